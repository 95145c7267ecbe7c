WITH {{data_tests raw}}
SELECT table_name, column_name, failures, passed FROM results WHERE test_name = 'not_null'
