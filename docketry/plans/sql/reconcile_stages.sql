-- How far each document got, and which stage must run next.
WITH traces(doc_id, step) AS (
    SELECT split_part(mapped_name, '.', 1), 1 FROM name_mappings
    UNION SELECT split_part(file_name, '.', 1), 2 FROM image_objects
    UNION SELECT doc_id, 3 FROM ocr_fields
    UNION SELECT split_part(file_name, '.', 1), 3 FROM kv_files WHERE ends_with(file_name, '.csv')
    UNION SELECT split_part(file_name, '.', 1), 4 FROM result_files
          WHERE bucket_name <> '' AND file_name <> '' AND json_type(try_cast(file_text AS JSON)) = 'OBJECT'
)
SELECT doc_id,
       bool_or(step = 1) AS has_mapping,
       bool_or(step = 2) AS has_image,
       bool_or(step = 3) AS has_rows,
       bool_or(step = 4) AS has_result,
       ['upload', 'ocr', 'match', 'load'][max(step)] AS next_stage
FROM traces
GROUP BY doc_id
