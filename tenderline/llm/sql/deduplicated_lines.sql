-- Every run of up to three lines is compared with all others by its text, without fingerprints.
WITH split AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM split
    WHERE words > 0
), runs AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line, list(content ORDER BY number) AS run
    FROM filled, (VALUES (1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)) AS shapes (size, step)
    GROUP BY doc_id, size, place - step
    HAVING count(*) = size AND (size = 3 OR sum(words) >= 50)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS is_removed
    FROM (FROM runs QUALIFY [doc_id, first_line] > min([doc_id, last_line]) OVER (PARTITION BY run))
)
SELECT doc_id,
       CASE WHEN count(line) > 0
           THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
       END AS text,
       count(line)::INT AS n_lines,
       count(is_removed)::INT AS n_removed_lines
FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
