WHEN :argument_error IS NOT NULL OR :argument_body IS NULL THEN 'transport_error'
WHEN :argument_json IS NULL THEN 'not_json'
WHEN json_type(:argument_json, '$.result') IS NULL THEN 'no_result'
WHEN json_type(:argument_json, '$.result') = 'NULL' THEN 'null_result'
