WITH {{runs}}
FROM run_heights
