WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, range(1, 4) AS sizes(size)
),
counts AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
inside AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT c.lang, c.words, c.f AS a, unnest(range(1, len(c.words))) AS k
    FROM candidates c ANTI JOIN inside i ON i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
