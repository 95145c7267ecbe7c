/* Why a receipts call failed, from receipts_error, receipts_body and receipts_json. */
CASE
    {{envelope_fault receipts}}
    WHEN json_type(receipts_json, '$.result') = 'ARRAY'
        AND len(list_filter(json_extract(receipts_json, '$.result[*]'), lambda item: (
            {{all_strings json_type(item, [
                'blockHash', 'blockNumber', 'cumulativeGasUsed', 'effectiveGasPrice', 'from',
                'gasUsed', 'logsBloom', 'status', 'transactionHash', 'transactionIndex', 'type'])}}
            AND coalesce(json_type(item, 'to'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(item, 'contractAddress'), 'NULL') IN ('NULL', 'VARCHAR')
            AND json_type(item, 'logs') = 'ARRAY'
            AND {{has_positions json_extract_string(item,
                ['blockNumber', 'transactionIndex', 'type'])}}
        ) IS NOT TRUE)) = 0
    THEN NULL
    ELSE 'bad_record'
END
