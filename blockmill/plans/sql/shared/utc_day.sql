(:argument AT TIME ZONE 'UTC')::DATE
