-- Every missing required property of every message.
WITH missing(source, source_id, place, property) AS (
    SELECT 'upload', event_id, 1, 'name' FROM upload_events WHERE coalesce(file_name, '') = ''
    UNION SELECT 'task', task_id, 1, 'bucket' FROM task_requests WHERE coalesce(bucket_name, '') = ''
    UNION SELECT 'task', task_id, 2, 'name' FROM task_requests WHERE coalesce(file_name, '') = ''
    UNION SELECT 'task', task_id, 3, 'fields' FROM task_requests WHERE coalesce(cardinality(field_map), 0) = 0
    UNION SELECT 'call', call_id, 1, 'valueString' FROM extractor_calls WHERE coalesce(value_string, '') = ''
    UNION SELECT 'call', call_id, 2, 'topic' FROM extractor_calls WHERE coalesce(topic, '') = ''
    UNION SELECT 'result', event_id, 1, 'name' FROM result_files WHERE coalesce(file_name, '') = ''
    UNION SELECT 'result', event_id, 2, 'bucket' FROM result_files WHERE coalesce(bucket_name, '') = ''
)
SELECT source,
       source_id,
       property,
       place = min(place) OVER (PARTITION BY source, source_id) AS is_first,
       property || if(source = 'result', ' has not been', ' is not')
           || ' provided. Make sure you have property ' || property || ' in the request' AS message
FROM missing
