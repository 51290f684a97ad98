-- The form fields of each OCR response as ordered, trimmed rows.
WITH page_rows AS (
    SELECT content_id, unnest(pages) AS page, unnest(range(len(pages))) AS page_idx FROM ocr_responses
), field_rows AS (
    SELECT content_id, page_idx, unnest(page.form_fields) AS pair, unnest(range(len(page.form_fields))) AS place
    FROM page_rows
), texts AS (
    SELECT *,
           [replace(regexp_replace(coalesce(content, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
                    chr(10), ' ')
            FOR content IN [pair.field_name.text_anchor.content, pair.field_value.text_anchor.content]] AS tidy
    FROM field_rows
)
SELECT content_id,
       (row_number() OVER (PARTITION BY content_id ORDER BY page_idx, place) - 1)::INTEGER AS row_idx,
       page_idx::INTEGER AS page_idx,
       tidy[1] AS field_name,
       coalesce(pair.field_name.confidence, 0) AS field_name_conf,
       tidy[2] AS field_value,
       coalesce(pair.field_value.confidence, 0) AS field_value_conf
FROM texts
