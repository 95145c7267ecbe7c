WITH {{files}},
{{data_tests file}}
SELECT * EXCLUDE (failing_rows) FROM results
