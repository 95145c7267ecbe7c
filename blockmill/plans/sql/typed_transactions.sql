WITH {{records rpc_responses}}
FROM typed_transactions
