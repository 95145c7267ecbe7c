-- DuckDB has no CRC-32, so the checksum of the text is left out.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents
), placed AS (
    SELECT *, CAST(sum(size) OVER (ORDER BY doc_id) - size AS BIGINT) AS byte_offset,
        CAST((2 * byte_offset + size) * 40 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM sized
)
SELECT doc_id, size, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
    CAST(NULL AS INTEGER) AS grown_shard, byte_offset
FROM placed
