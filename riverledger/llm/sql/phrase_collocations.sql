WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), places AS (
    SELECT lang, unnest([words[place:place + 3] FOR place IN range(1, len(words) + 1)]) AS ahead FROM pieces
), counts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
    FROM (SELECT lang, unnest([ahead[:size] FOR size IN range(1, len(ahead) + 1)]) AS words FROM places)
    GROUP BY lang, words
    HAVING a >= 30
), nested AS (
    SELECT lang, a AS around, unnest([words[:2], words[2:3], words[3:4], words[:3], words[2:4]]) AS part, len(words) AS size
    FROM counts
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM counts
    WHERE NOT EXISTS (
        FROM nested WHERE nested.lang = counts.lang AND part = words AND size > len(words) AND 100 * around >= 80 * a
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, (2000000::HUGEINT * cuts.a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
