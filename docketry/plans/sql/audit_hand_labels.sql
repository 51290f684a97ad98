WITH tidied AS (
    SELECT sample_id, actual_field_name, nullif(lower(field_name), '') AS printed,
           regexp_replace(regexp_replace(coalesce(actual_field_name, ''), '\pP', '', 'g'),
                          '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS tidy_label,
           sample_id > min(sample_id) OVER (
               PARTITION BY doc_id, field_name, field_name_conf, field_value, field_value_conf, actual_field_name
           ) AS is_pasted
    FROM labelled_fields
),
tallies AS (
    SELECT printed, lower(tidy_label) AS vote, count(*) AS n FROM tidied WHERE NOT is_pasted GROUP BY ALL
),
printed_labels AS (
    SELECT printed, sum(n) AS n_votes, CASE WHEN 2 * max(n) > sum(n) THEN arg_max(vote, n) END AS consensus
    FROM tallies GROUP BY printed
)
SELECT sample_id, tidy_label, coalesce(n_votes, 0)::BIGINT AS n_votes, consensus,
       CASE WHEN is_pasted THEN 'pasted'
            WHEN tidy_label = '' AND consensus != '' THEN 'skipped'
            WHEN consensus != lower(tidy_label) THEN 'disputed'
            WHEN actual_field_name != tidy_label THEN 'untidy'
            ELSE 'ok'
       END AS verdict
FROM tidied LEFT JOIN printed_labels USING (printed)
