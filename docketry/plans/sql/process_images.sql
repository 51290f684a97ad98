-- The outcome of each OCR task.
WITH judged AS (
    SELECT DISTINCT ON (task_id)
           task_id, file_name, enqueued_ts, pages,
           CASE WHEN coalesce(bucket_name, '') = '' THEN 'bucket'
                WHEN coalesce(file_name, '') = '' THEN 'name'
                WHEN coalesce(cardinality(field_map), 0) = 0 THEN 'fields'
                WHEN image_objects.content_id IS NULL THEN 'image'
                WHEN ocr_responses.content_id IS NULL THEN 'ocr'
           END AS problem
    FROM task_requests
    LEFT JOIN image_objects USING (file_name)
    LEFT JOIN ocr_responses ON ocr_responses.content_id = image_objects.content_id
    WHERE queue_name = 'ocr'
)
SELECT task_id,
       204 AS status_code,
       problem,
       if(substr(file_name, instr(file_name, '.') + 1) = 'png', 'image/png', 'image/jpeg') AS mime_type,
       split_part(file_name, '.', 1) || '.csv' AS csv_name,
       coalesce(list_sum([len(page.form_fields) FOR page IN pages]), 0)::BIGINT AS n_rows,
       row_number() OVER (PARTITION BY csv_name ORDER BY enqueued_ts DESC, task_id DESC) = 1 AS is_current
FROM judged
WHERE problem IS NULL
UNION ALL
SELECT task_id, 400, problem, NULL, NULL, NULL, false FROM judged WHERE problem IS NOT NULL
