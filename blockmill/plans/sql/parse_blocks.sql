WITH {{responses rpc_responses}}
SELECT run_id, requested_number, block ->> 'baseFeePerGas' AS base_fee_per_gas,
    block ->> 'difficulty' AS difficulty, block ->> 'extraData' AS extra_data,
    block ->> 'gasLimit' AS gas_limit, block ->> 'gasUsed' AS gas_used, block ->> 'hash' AS hash,
    block ->> 'logsBloom' AS logs_bloom, block ->> 'miner' AS miner,
    block ->> 'mixHash' AS mix_hash,
    block ->> 'nonce' AS nonce, block ->> 'number' AS number, block ->> 'parentHash' AS parent_hash,
    block ->> 'receiptsRoot' AS receipts_root, block ->> 'sha3Uncles' AS sha3_uncles,
    block ->> 'size' AS size, block ->> 'stateRoot' AS state_root,
    block ->> 'timestamp' AS datetime,
    block ->> 'totalDifficulty' AS total_difficulty,
    block ->> 'transactionsRoot' AS transactions_root,
    block ->> '$.uncles[*]' AS uncles
FROM accepted
