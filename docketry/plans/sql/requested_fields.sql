-- The fields that each document's latest valid match task asks for.
WITH winners AS (
    SELECT split_part(file_name, '.', 1) AS doc_id, task_id, field_map
    FROM task_requests
    WHERE queue_name = 'match' AND bucket_name <> '' AND file_name <> '' AND cardinality(field_map) > 0
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY enqueued_ts DESC, task_id DESC) = 1
)
SELECT doc_id,
       unnest(map_keys(field_map)) AS field,
       unnest(map_values(field_map)) AS extractor,
       unnest(range(len(map_keys(field_map))))::INTEGER AS field_pos,
       task_id
FROM winners
