WITH {{distinct_tables}}
SELECT 'blocks' AS entity, hash AS record_key, 'blocks/block_' || number || '.json' AS file_path,
    json_object(
        'base_fee_per_gas', base_fee_per_gas::UBIGINT, 'difficulty', difficulty::UBIGINT,
        'extra_data', extra_data, 'gas_limit', gas_limit::UBIGINT, 'gas_used', gas_used::UBIGINT,
        'hash', hash, 'logs_bloom', logs_bloom, 'miner', miner, 'mix_hash', mix_hash, 'nonce',
        nonce,
        'number', number, 'parent_hash', parent_hash, 'receipts_root', receipts_root,
        'sha3_uncles', sha3_uncles, 'size', size, 'state_root', state_root, 'datetime',
        {{landed_time}},
        'total_difficulty', total_difficulty::UBIGINT, 'transaction_hashes', transaction_hashes,
        'transactions_root', transactions_root, 'uncles', uncles)::VARCHAR AS json_text
FROM blocks
UNION ALL
SELECT 'transactions', hash, 'transactions/tx_' || hash || '.json',
    json_object(
        'block_hash', block_hash, 'block_number', block_number, 'chain_id', chain_id::UBIGINT,
        'from', from_address, 'gas', gas::UBIGINT, 'gas_price', gas_price::UBIGINT, 'hash', hash,
        'input', input, 'nonce', nonce::UBIGINT, 'r', r, 's', s, 'to', to_address,
        'transaction_index', transaction_index, 'tx_type', tx_type, 'v', v, 'value', value::UBIGINT,
        'datetime', {{landed_time}})::VARCHAR
FROM transactions
UNION ALL
SELECT 'receipts', transaction_hash, 'receipts/receipt_' || transaction_hash || '.json',
    left(json_object(
        'block_hash', block_hash, 'block_number', block_number, 'contract_address',
        contract_address,
        'cumulative_gas_used', cumulative_gas_used::UBIGINT,
        'effective_gas_price', effective_gas_price::UBIGINT, 'from', from_address,
        'gas_used', gas_used::UBIGINT)::VARCHAR, -1)
    || ',"logs":[' || coalesce(array_to_string(logs, ','), '') || '],'
    || right(json_object(
        'logs_bloom', logs_bloom, 'status', status, 'to', to_address,
        'transaction_hash', transaction_hash, 'transaction_index', transaction_index,
        'tx_type', tx_type, 'datetime', {{landed_time}})::VARCHAR, -1)
FROM receipts
