WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, payload) AS rn
        FROM put_events
        WHERE json_valid(payload)
    ) WHERE rn = 1
),
idx AS (
    SELECT message_id, received_at, payload,
           unnest(range(CAST(coalesce(json_array_length(payload, '$.Records'), 0) AS BIGINT))) AS i
    FROM kept
)
SELECT message_id, received_at, CAST(i AS INTEGER) AS record_index,
       CAST(json_extract_string(payload, '$.Records[' || i || '].eventTime') AS TIMESTAMPTZ) AS event_time,
       json_extract_string(payload, '$.Records[' || i || '].eventName') AS event_name,
       json_extract_string(payload, '$.Records[' || i || '].s3.bucket.name') AS bucket,
       json_extract_string(payload, '$.Records[' || i || '].s3.object.key') AS object_key,
       CAST(json_extract(payload, '$.Records[' || i || '].s3.object.size') AS BIGINT) AS object_size
FROM idx
