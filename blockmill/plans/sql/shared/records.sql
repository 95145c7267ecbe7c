{{responses :argument}},
-- The typed records of the accepted responses, and the last one per landing key.
typed_blocks AS MATERIALIZED (
    SELECT run_id, requested_number,
        {{u64 block ->> 'baseFeePerGas'}} AS base_fee_per_gas,
        {{u64 block ->> 'difficulty'}} AS difficulty,
        block ->> 'extraData' AS extra_data,
        {{u64 block ->> 'gasLimit'}} AS gas_limit,
        {{u64 block ->> 'gasUsed'}} AS gas_used,
        block ->> 'hash' AS hash,
        block ->> 'logsBloom' AS logs_bloom,
        block ->> 'miner' AS miner,
        block ->> 'mixHash' AS mix_hash,
        block ->> 'nonce' AS nonce,
        {{u64 block ->> 'number'}}::BIGINT AS number,
        block ->> 'parentHash' AS parent_hash,
        block ->> 'receiptsRoot' AS receipts_root,
        block ->> 'sha3Uncles' AS sha3_uncles,
        {{u64 block ->> 'size'}}::BIGINT AS size,
        block ->> 'stateRoot' AS state_root,
        {{block_time block ->> 'timestamp'}} AS datetime,
        {{u64 block ->> 'totalDifficulty'}} AS total_difficulty,
        block ->> '$.transactions[*].hash' AS transaction_hashes,
        block ->> 'transactionsRoot' AS transactions_root,
        block ->> '$.uncles[*]' AS uncles
    FROM accepted
),
first_with_number AS (
    SELECT run_id, number AS block_number, arg_min(datetime, requested_number) AS named_time
    FROM typed_blocks GROUP BY ALL
),
first_of_run AS (
    SELECT run_id,
        arg_min(number, requested_number) AS first_number,
        arg_min(datetime, requested_number) AS first_time
    FROM typed_blocks GROUP BY ALL
),
decoded_transactions AS (
    SELECT run_id, requested_number, list_position,
        item ->> 'blockHash' AS block_hash,
        {{u64 item ->> 'blockNumber'}}::BIGINT AS block_number,
        {{u64 item ->> 'chainId'}} AS chain_id,
        item ->> 'from' AS from_address,
        {{u64 item ->> 'gas'}} AS gas,
        {{u64 item ->> 'gasPrice'}} AS gas_price,
        item ->> 'hash' AS hash,
        item ->> 'input' AS input,
        {{u64 item ->> 'nonce'}} AS nonce,
        item ->> 'r' AS r,
        item ->> 's' AS s,
        item ->> 'to' AS to_address,
        {{u64 item ->> 'transactionIndex'}}::BIGINT AS transaction_index,
        {{u64 item ->> 'type'}}::BIGINT AS tx_type,
        item ->> 'v' AS v,
        {{u64 item ->> 'value'}} AS value
    FROM sent_transactions
),
decoded_receipts AS (
    SELECT run_id, requested_number, list_position,
        item ->> 'blockHash' AS block_hash,
        {{u64 item ->> 'blockNumber'}}::BIGINT AS block_number,
        item ->> 'contractAddress' AS contract_address,
        {{u64 item ->> 'cumulativeGasUsed'}} AS cumulative_gas_used,
        {{u64 item ->> 'effectiveGasPrice'}} AS effective_gas_price,
        item ->> 'from' AS from_address,
        {{u64 item ->> 'gasUsed'}} AS gas_used,
        list_transform(json_extract(item, '$.logs[*]'), lambda log: json_normalize(log)::VARCHAR)
            AS logs,
        item ->> 'logsBloom' AS logs_bloom,
        {{u64 item ->> 'status'}} = 1 AS status,
        item ->> 'to' AS to_address,
        item ->> 'transactionHash' AS transaction_hash,
        {{u64 item ->> 'transactionIndex'}}::BIGINT AS transaction_index,
        {{u64 item ->> 'type'}}::BIGINT AS tx_type
    FROM sent_receipts
),
typed_transactions AS (
    SELECT decoded_transactions.*, coalesce(named_time, first_time) AS datetime
    FROM decoded_transactions
    LEFT JOIN first_with_number USING (run_id, block_number)
    JOIN first_of_run USING (run_id)
),
typed_receipts AS (
    SELECT decoded_receipts.*, coalesce(named_time, first_time) AS datetime
    FROM decoded_receipts
    LEFT JOIN first_with_number USING (run_id, block_number)
    JOIN first_of_run USING (run_id)
),
landed_blocks AS (
    FROM typed_blocks
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY run_id DESC, requested_number DESC) = 1
),
landed_transactions AS (
    FROM typed_transactions
    QUALIFY row_number() OVER (
        PARTITION BY hash ORDER BY run_id DESC, requested_number DESC, list_position DESC) = 1
),
landed_receipts AS (
    FROM typed_receipts
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash
        ORDER BY run_id DESC, requested_number DESC, list_position DESC) = 1
)
