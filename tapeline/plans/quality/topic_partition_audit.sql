WITH messages AS (
    SELECT *,
           msg_offset - 1 - lag(msg_offset, 1, msg_offset - 1)
               OVER (PARTITION BY partition_id ORDER BY msg_offset) AS missing,
           count(msg_key) OVER (PARTITION BY partition_id, msg_key) AS key_count
    FROM tick_records
)
SELECT partition_id,
       count(*) AS message_count,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       sum(missing)::BIGINT AS missing_offsets,
       count(*) FILTER (missing > 0) AS gap_count,
       max(missing) AS longest_gap,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       max(key_count) AS top_key_count
FROM messages
GROUP BY partition_id
