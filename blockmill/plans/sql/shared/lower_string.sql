CASE WHEN json_type(log, :argument) = 'VARCHAR' THEN lower(log ->> :argument) END
