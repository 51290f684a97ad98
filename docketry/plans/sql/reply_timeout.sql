-- Each outside call with the last well-formed reply within 20 seconds, found by pairing them all.
WITH calls AS (
    SELECT DISTINCT call_id, topic, sent_ts FROM extractor_calls WHERE extractor <> 'totalWeight' AND topic <> ''
), replies AS (
    SELECT DISTINCT message_id, topic, published_ts, try_cast(reply_text AS JSON) AS reply
    FROM extractor_replies
    WHERE json_type(reply) = 'OBJECT'
)
SELECT call_id,
       message_id IS NULL AS timed_out,
       count(message_id) OVER (PARTITION BY call_id) AS n_replies,
       message_id,
       CASE WHEN timed_out THEN false
            WHEN json_type(reply, '$.success') = 'BOOLEAN' THEN (reply ->> '$.success') = 'true'
       END AS success,
       CASE WHEN timed_out THEN 'timeout'
            WHEN json_type(reply, '$.error.type') = 'VARCHAR' THEN reply ->> '$.error.type'
       END AS error_type,
       CASE WHEN json_type(reply, '$.value') = 'VARCHAR' THEN reply ->> '$.value' END AS value
FROM calls
LEFT JOIN replies
    ON replies.topic = calls.topic AND epoch_us(published_ts) - epoch_us(sent_ts) BETWEEN 0 AND 20000000
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY published_ts DESC, message_id DESC) = 1
