-- How many ids of `referring` are null or absent from `target`.
SELECT count(*) AS row_count,
       count(*) - count(id) AS null_rows,
       count(id) FILTER (is_absent) AS orphan_rows,
       count(DISTINCT id) FILTER (is_absent) AS orphan_ids
FROM (SELECT id, NOT EXISTS (FROM target t WHERE t.id = r.id) AS is_absent FROM referring r)
