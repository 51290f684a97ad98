-- The images whose names start with each result's document id.
WITH documents AS (
    SELECT DISTINCT split_part(file_name, '.', 1) AS doc_id FROM result_files WHERE file_name <> ''
)
SELECT doc_id,
       count(file_name) AS n_images,
       count(*) FILTER (split_part(file_name, '.', 1) = doc_id) AS n_same_stem,
       CASE WHEN n_images = 1 THEN min(file_name) END AS image_name,
       CASE WHEN n_images = 0 THEN 'Image cannot be found'
            WHEN n_images > 1 THEN 'Cannot reconcile filename to unique image'
       END AS error
FROM documents LEFT JOIN image_objects ON starts_with(file_name, doc_id)
GROUP BY doc_id
