WITH RECURSIVE kept AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
components AS (
    SELECT vec_id, place, i // (len(embedding) // 16) AS part, i, floor(256 * embedding[i + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS i FROM kept)
),
codebooks AS (
    SELECT 0 AS step, part, place AS entry, i, x AS y FROM components WHERE place < 64
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
            FROM components JOIN codebooks USING (part, i) WHERE step < 2 GROUP BY ALL
        ),
        nearest AS (SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry FROM distances GROUP BY ALL),
        means AS (
            SELECT entry, i, floor(sum(x) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part) GROUP BY ALL
        )
        SELECT step + 1, part, entry, i, coalesce(mean, y)
        FROM codebooks LEFT JOIN means USING (entry, i) WHERE step < 2
    )
),
final AS (SELECT * FROM codebooks WHERE step = 2),
last_distances AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN final USING (part, i) GROUP BY ALL
),
assigned AS (
    SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry, min(distance) AS least_distance
    FROM last_distances GROUP BY ALL
),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(least_distance)::BIGINT AS error
    FROM assigned GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, i)) FROM final) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
