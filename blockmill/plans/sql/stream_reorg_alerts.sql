WITH {{records rpc_responses}},
steps AS (
    SELECT requested_number, run_id, lag(run_id) OVER runs AS previous_run_id,
        lag(hash) OVER runs AS old_hash, hash AS new_hash,
        lag(transaction_hashes) OVER runs AS old_list, transaction_hashes AS new_list
    FROM typed_blocks
    WINDOW runs AS (PARTITION BY requested_number ORDER BY run_id)
)
SELECT * EXCLUDE (old_list, new_list),
    len(list_distinct(list_filter(old_list, lambda tx: NOT list_contains(new_list, tx))))
        AS dropped_transactions,
    len(list_distinct(list_filter(new_list, lambda tx: NOT list_contains(old_list, tx))))
        AS added_transactions
FROM steps WHERE old_hash <> new_hash
