/* Why a block call failed, from block_error, block_body and block_json; null if it didn't. */
CASE
    {{envelope_fault block}}
    WHEN {{all_strings json_type(block_json -> '$.result', [
            'difficulty', 'extraData', 'gasLimit', 'gasUsed', 'hash', 'logsBloom', 'miner',
            'mixHash',
            'nonce', 'number', 'parentHash', 'receiptsRoot', 'sha3Uncles', 'size', 'stateRoot',
            'timestamp', 'totalDifficulty', 'transactionsRoot'])}}
        AND coalesce(json_type(block_json, '$.result.baseFeePerGas'), 'NULL') IN ('NULL', 'VARCHAR')
        AND {{has_positions json_extract_string(block_json -> '$.result', ['number', 'size'])}}
        AND json_type(block_json, '$.result.uncles') = 'ARRAY'
        AND {{all_strings json_type(block_json, '$.result.uncles[*]')}}
        AND json_type(block_json, '$.result.transactions') = 'ARRAY'
        AND len(list_filter(json_extract(block_json, '$.result.transactions[*]'), lambda tx: (
            {{all_strings json_type(tx, [
                'blockHash', 'blockNumber', 'chainId', 'from', 'gas', 'gasPrice', 'hash', 'input',
                'nonce', 'r', 's', 'transactionIndex', 'type', 'v', 'value'])}}
            AND coalesce(json_type(tx, 'to'), 'NULL') IN ('NULL', 'VARCHAR')
            AND {{has_positions json_extract_string(tx,
                ['blockNumber', 'transactionIndex', 'type'])}}
        ) IS NOT TRUE)) = 0
    THEN NULL
    ELSE 'bad_record'
END
