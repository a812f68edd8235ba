-- How often each field of the row images is present, null and absent.
SELECT table_name, field_name, is_declared, count(*) AS present,
       count(*) FILTER (json_kind = 'NULL') AS null_values,
       (SELECT count(*) FROM land_change_stream l WHERE l.table_name = f.table_name) - count(*) AS absent,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM image_fields f
GROUP BY table_name, field_name, is_declared
