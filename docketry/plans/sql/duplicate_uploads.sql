-- Accepted file names whose current image is also that of another name.
WITH current_uploads AS (
    SELECT *
    FROM upload_events
    WHERE substr(file_name, instr(file_name, '.') + 1) IN ('png', 'jpg', 'jpeg')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT file_name,
       event_id,
       content_id,
       count(*) OVER (PARTITION BY content_id) AS n_names,
       first_value(file_name) OVER (PARTITION BY content_id ORDER BY event_ts, event_id) AS first_name,
       file_name <> first_name AS is_duplicate
FROM current_uploads
WHERE content_id IS NOT NULL
QUALIFY n_names > 1
