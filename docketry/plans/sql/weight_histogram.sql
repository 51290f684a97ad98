-- The density histogram of the finite reference weights in 100 equal bins.
WITH finite AS (
    SELECT weight FROM reference_weights WHERE isfinite(weight)
), span AS (
    SELECT if(min(weight) = max(weight), 0.5, 0)::DOUBLE AS margin,
           min(weight) - margin AS low,
           (max(weight) + margin - low) / 100 AS width,
           count(*) AS n
    FROM finite
    HAVING n > 0
), bins AS (
    SELECT unnest(range(100))::INTEGER AS bin, low, width, n FROM span
)
SELECT bin,
       low + bin * width AS bin_low,
       low + (bin + 1) * width AS bin_high,
       count(weight) AS n_weights,
       count(weight) / width / n AS density
FROM bins LEFT JOIN finite ON bin = least(floor((weight - low) / width), 99)
GROUP BY bin, low, width, n
