/* A hex quantity in 64 bits: 0 if it is invalid or too large. */
coalesce(
    try_cast('0x' || regexp_extract(:argument, '^(?:0x)?\+?0*([0-9a-fA-F]+)$', 1) AS UBIGINT),
    CASE WHEN (:argument) IS NOT NULL THEN 0 END
)::DECIMAL(20, 0)
