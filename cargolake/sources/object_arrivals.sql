-- uses: put_event_records
SELECT bucket, object_key, count(*) AS uploads, min(event_time) AS first_event, max(event_time) AS last_event
FROM put_event_records
WHERE starts_with(event_name, 'ObjectCreated:')
GROUP BY bucket, object_key
