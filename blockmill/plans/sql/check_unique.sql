WITH {{data_tests raw}}
SELECT table_name, column_name, failures, failing_rows, passed FROM results
WHERE test_name = 'unique'
