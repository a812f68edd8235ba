-- Repeats and gaps in each topic partition's offsets.
WITH offsets AS (
    SELECT topic, partition_no, log_offset, count(*) AS copies,
           coalesce(log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1, 0)
               AS gap
    FROM change_messages
    GROUP BY topic, partition_no, log_offset
)
SELECT topic, partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS repeats, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM offsets
GROUP BY ALL
