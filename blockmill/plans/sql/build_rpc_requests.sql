WITH {{runs}}
SELECT DISTINCT requested_number, rpc_method,
    printf('{"id":1,"jsonrpc":"2.0","method":"%s","params":["0x%x"%s]}', rpc_method,
        requested_number, rest)
        AS request_body
FROM run_heights,
    (VALUES ('eth_getBlockByNumber', ',true'), ('eth_getBlockReceipts', ''))
        AS methods(rpc_method, rest)
