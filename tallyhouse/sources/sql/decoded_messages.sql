-- Each message once, with its envelope's parts and the reason, if any, why it is unusable.
WITH parsed AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
           nullif(regexp_extract(topic, '^banking\.public\.(customers|account|transactions)$', 1), '')
               AS table_name,
           CASE WHEN json_valid(message_value) THEN message_value END::JSON AS document
    FROM change_messages
), enveloped AS (
    SELECT *, rtrim(table_name, 's') || '_id' AS id_name,
           CASE WHEN json_type(document, '$.payload') <> 'NULL' THEN json_extract(document, '$.payload')
                ELSE document END AS envelope
    FROM parsed
), opened AS (
    -- A JSON value is an integer if its own text, in which strings keep their quotes, is only digits.
    SELECT *, json_extract(envelope, '$.after') AS image,
           CASE WHEN json_type(envelope, '$.op') = 'VARCHAR' THEN envelope ->> '$.op' END AS op,
           list_transform(
               [json_extract(envelope, '$.ts_ms'),
                json_extract(envelope, '$.after.' || id_name),
                json_extract(envelope, '$.before.' || id_name),
                json_extract(CASE WHEN json_valid(message_key) THEN message_key END, '$.' || id_name)],
               lambda value: try_cast(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT)) AS integers
    FROM enveloped
)
SELECT topic, partition_no, log_offset, message_value, broker_time, table_name, op, image,
       integers[1] AS ts_ms,
       CASE WHEN op = 'd' THEN coalesce(integers[3], integers[4]) ELSE integers[2] END AS row_id,
       CASE WHEN table_name IS NULL THEN 'other_topic'
            WHEN message_value IS NULL OR message_value = '' THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN op IS NULL OR integers[1] IS NULL THEN 'bad_envelope'
            WHEN op <> 'd' AND json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_image'
            WHEN op <> 'd' AND integers[2] IS NULL THEN 'no_key' END AS reason
FROM opened
