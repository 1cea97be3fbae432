WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           [('0x' || substring(sha256('1:' || doc_id), first, 8))::BIGINT FOR first IN [1, 9, 17, 25]] AS h
    FROM documents
), parts AS (
    SELECT doc_id, content, n,
           CASE
               WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
               WHEN h[4] % 100 < 20 THEN 'spm'
               ELSE 'psm'
           END AS form,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
           coalesce(array_to_string(units[1:first_cut], ''), '') AS head,
           coalesce(array_to_string(units[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(units[second_cut + 1:n], ''), '') AS tail
    FROM texts
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form
                  WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                  WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                  ELSE content
              END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM parts
