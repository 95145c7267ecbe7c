WITH {{responses rpc_responses}}
SELECT run_id, requested_number, list_position, item ->> 'blockHash' AS block_hash,
    item ->> 'blockNumber' AS block_number, item ->> 'chainId' AS chain_id,
    item ->> 'from' AS from_address, item ->> 'gas' AS gas, item ->> 'gasPrice' AS gas_price,
    item ->> 'hash' AS hash, item ->> 'input' AS input, item ->> 'nonce' AS nonce,
    item ->> 'r' AS r,
    item ->> 's' AS s, item ->> 'to' AS to_address,
    item ->> 'transactionIndex' AS transaction_index,
    item ->> 'type' AS tx_type, item ->> 'v' AS v, item ->> 'value' AS value
FROM sent_transactions
