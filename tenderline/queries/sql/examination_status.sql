SELECT p.purchase_id,
       count(*) OVER (PARTITION BY p.purchase_id) AS examination_count,
       e.examination_id, e.expected_end, c.status_no,
       CASE WHEN c.status_no = 643 THEN 1 END AS indication
FROM purchase p
JOIN {examinations} e USING (lot_entity_id)
LEFT JOIN code_list c ON c.list_name = 'exam_status' AND c.code = e.status_code AND c.category = 100
QUALIFY row_number() OVER (
    PARTITION BY p.purchase_id
    ORDER BY e.expected_end DESC NULLS LAST, e.examination_id DESC NULLS LAST,
             e.status_code DESC NULLS LAST
) = 1
