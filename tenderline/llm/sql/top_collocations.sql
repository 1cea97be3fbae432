WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang,
           unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) sizes (size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), weakest AS (
    SELECT p.lang, p.words, p.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * p.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) p
    JOIN frequent head ON head.lang = p.lang AND head.words = p.words[1:cut]
    JOIN frequent tail ON tail.lang = p.lang AND tail.words = p.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.words ORDER BY score, cut) = 1
), inside AS (
    SELECT lang, words[first:last] AS words, f
    FROM frequent, range(1, 4) firsts (first), range(2, 5) lasts (last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), surviving AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM weakest w
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = w.lang AND i.words = w.words AND 100 * i.f >= 80 * w.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM surviving
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals USING (lang)
QUALIFY rank <= 2000
