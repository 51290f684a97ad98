-- The range of weights with at least 5% of the finite reference weights on either side.
WITH ranked AS (
    SELECT weight,
           20 * count(*) OVER (ORDER BY weight) < count(*) OVER () AS is_below,
           20 * count(*) OVER (ORDER BY weight DESC) < count(*) OVER () AS is_above
    FROM reference_weights
    WHERE isfinite(weight)
)
SELECT count(*) AS n_weights,
       (SELECT count(*) FROM reference_weights) - count(*) AS n_ignored,
       min(weight) FILTER (NOT is_below) AS low,
       max(weight) FILTER (NOT is_above) AS high,
       count(*) FILTER (is_below) AS n_below,
       count(*) FILTER (is_above) AS n_above
FROM ranked
