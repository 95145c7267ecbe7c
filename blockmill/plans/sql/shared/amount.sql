/* An exact amount, or null beyond 38 digits. */
try_cast((:argument)::VARCHAR AS DECIMAL(38, 0))
