-- Each row of a table of file writes with its first problem, and the typed readable ones.
declared(entity, kind, names) AS (
    VALUES
        ('blocks', 'u64', ['base_fee_per_gas', 'difficulty', 'gas_limit', 'gas_used',
            'total_difficulty']),
        ('blocks', 'bigint', ['number', 'size']),
        ('blocks', 'text', ['extra_data', 'hash', 'logs_bloom', 'miner', 'mix_hash', 'nonce',
            'parent_hash', 'receipts_root', 'sha3_uncles', 'state_root', 'transactions_root']),
        ('blocks', 'texts', ['transaction_hashes', 'uncles']),
        ('blocks', 'time', ['datetime']),
        ('transactions', 'u64', ['chain_id', 'gas', 'gas_price', 'nonce', 'value']),
        ('transactions', 'bigint', ['block_number', 'transaction_index', 'tx_type']),
        ('transactions', 'text', ['block_hash', 'from', 'hash', 'input', 'r', 's', 'to', 'v']),
        ('transactions', 'time', ['datetime']),
        ('receipts', 'u64', ['cumulative_gas_used', 'effective_gas_price', 'gas_used']),
        ('receipts', 'bigint', ['block_number', 'transaction_index', 'tx_type']),
        ('receipts', 'text', ['block_hash', 'contract_address', 'from', 'logs_bloom', 'to',
            'transaction_hash']),
        ('receipts', 'flag', ['status']),
        ('receipts', 'list', ['logs']),
        ('receipts', 'time', ['datetime'])
),
documents AS MATERIALIZED (
    SELECT *,
        nullif(regexp_extract(file_path, '^(blocks|transactions|receipts)/[^/]*\.json$', 1), '')
            AS entity,
        CASE WHEN json_valid(file_text) THEN file_text END::JSON AS doc
    FROM :argument
),
members AS (
    SELECT write_id, kind, doc -> ('$.' || name) AS member
    FROM documents JOIN (SELECT entity, kind, unnest(names) AS name FROM declared) USING (entity)
),
mistyped AS (
    SELECT write_id FROM members
    WHERE json_type(member) <> 'NULL' AND NOT CASE kind
        WHEN 'u64' THEN json_type(member) = 'UBIGINT'
        WHEN 'bigint' THEN json_type(member) = 'UBIGINT' AND try_cast(member AS BIGINT) IS NOT NULL
        WHEN 'text' THEN json_type(member) = 'VARCHAR'
        WHEN 'flag' THEN json_type(member) = 'BOOLEAN'
        WHEN 'list' THEN json_type(member) = 'ARRAY'
        WHEN 'texts' THEN json_type(member) = 'ARRAY' AND {{all_strings json_type(member, '$[*]')}}
        WHEN 'time' THEN regexp_full_match(member ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            AND try_strptime(member ->> '$', '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    END
),
files AS MATERIALIZED (
    SELECT *,
        doc ->> (CASE entity WHEN 'receipts' THEN 'transaction_hash' ELSE 'hash' END) AS record_key,
        try_cast(doc ->> (CASE entity WHEN 'blocks' THEN 'number' ELSE 'block_number' END)
            AS BIGINT) AS height,
        doc ->> (CASE entity WHEN 'blocks' THEN 'hash' ELSE 'block_hash' END) AS block_hash,
        try_strptime(doc ->> 'datetime', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS datetime,
        CASE
            WHEN entity IS NULL THEN 'ignored_path'
            WHEN coalesce(file_text, '') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN write_id IN (FROM mistyped) THEN 'wrong_type'
            WHEN record_key IS NULL THEN 'no_key'
            WHEN height IS NULL THEN 'no_height'
            WHEN datetime IS NULL THEN 'no_time'
        END AS problem
    FROM documents
),
readable AS MATERIALIZED (
    FROM files WHERE problem IS NULL OR problem IN ('no_key', 'no_height', 'no_time')
),
file_blocks AS (
    SELECT (doc ->> 'base_fee_per_gas')::DECIMAL(20, 0) AS base_fee_per_gas,
        (doc ->> 'difficulty')::DECIMAL(20, 0) AS difficulty,
        doc ->> 'extra_data' AS extra_data,
        (doc ->> 'gas_limit')::DECIMAL(20, 0) AS gas_limit,
        (doc ->> 'gas_used')::DECIMAL(20, 0) AS gas_used,
        record_key AS hash,
        doc ->> 'logs_bloom' AS logs_bloom,
        doc ->> 'miner' AS miner,
        doc ->> 'mix_hash' AS mix_hash,
        doc ->> 'nonce' AS nonce,
        height AS number,
        doc ->> 'parent_hash' AS parent_hash,
        doc ->> 'receipts_root' AS receipts_root,
        doc ->> 'sha3_uncles' AS sha3_uncles,
        (doc ->> 'size')::BIGINT AS size,
        doc ->> 'state_root' AS state_root,
        datetime,
        (doc ->> 'total_difficulty')::DECIMAL(20, 0) AS total_difficulty,
        (doc -> 'transaction_hashes')::VARCHAR[] AS transaction_hashes,
        doc ->> 'transactions_root' AS transactions_root,
        (doc -> 'uncles')::VARCHAR[] AS uncles
    FROM readable WHERE entity = 'blocks'
),
file_transactions AS (
    SELECT block_hash,
        height AS block_number,
        (doc ->> 'chain_id')::DECIMAL(20, 0) AS chain_id,
        doc ->> 'from' AS from_address,
        (doc ->> 'gas')::DECIMAL(20, 0) AS gas,
        (doc ->> 'gas_price')::DECIMAL(20, 0) AS gas_price,
        record_key AS hash,
        doc ->> 'input' AS input,
        (doc ->> 'nonce')::DECIMAL(20, 0) AS nonce,
        doc ->> 'r' AS r,
        doc ->> 's' AS s,
        doc ->> 'to' AS to_address,
        (doc ->> 'transaction_index')::BIGINT AS transaction_index,
        (doc ->> 'tx_type')::BIGINT AS tx_type,
        doc ->> 'v' AS v,
        (doc ->> 'value')::DECIMAL(20, 0) AS value,
        datetime
    FROM readable WHERE entity = 'transactions'
),
file_receipts AS (
    SELECT block_hash,
        height AS block_number,
        doc ->> 'contract_address' AS contract_address,
        (doc ->> 'cumulative_gas_used')::DECIMAL(20, 0) AS cumulative_gas_used,
        (doc ->> 'effective_gas_price')::DECIMAL(20, 0) AS effective_gas_price,
        doc ->> 'from' AS from_address,
        (doc ->> 'gas_used')::DECIMAL(20, 0) AS gas_used,
        CASE WHEN json_type(doc, 'logs') = 'ARRAY'
            THEN list_transform(json_extract(doc, '$.logs[*]'),
                lambda log: json_normalize(log)::VARCHAR)
        END AS logs,
        doc ->> 'logs_bloom' AS logs_bloom,
        (doc ->> 'status')::BOOLEAN AS status,
        doc ->> 'to' AS to_address,
        record_key AS transaction_hash,
        (doc ->> 'transaction_index')::BIGINT AS transaction_index,
        (doc ->> 'tx_type')::BIGINT AS tx_type,
        datetime
    FROM readable WHERE entity = 'receipts'
)
