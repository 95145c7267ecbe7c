WITH {{responses rpc_responses}}
SELECT run_id, requested_number, list_position, item ->> 'blockHash' AS block_hash,
    item ->> 'blockNumber' AS block_number, item ->> 'contractAddress' AS contract_address,
    item ->> 'cumulativeGasUsed' AS cumulative_gas_used,
    item ->> 'effectiveGasPrice' AS effective_gas_price, item ->> 'from' AS from_address,
    item ->> 'gasUsed' AS gas_used,
    list_transform(json_extract(item, '$.logs[*]'), lambda log: json_normalize(log)::VARCHAR)
        AS logs,
    item ->> 'logsBloom' AS logs_bloom, item ->> 'status' AS status, item ->> 'to' AS to_address,
    item ->> 'transactionHash' AS transaction_hash,
    item ->> 'transactionIndex' AS transaction_index,
    item ->> 'type' AS tx_type
FROM sent_receipts
