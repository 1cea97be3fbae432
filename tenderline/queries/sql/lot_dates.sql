SELECT p.purchase_id,
       count(l.lot_id) AS lot_count,
       max(l.created_at)::DATE AS export_date,
       max(l.tender.request_end)::DATE AS bids_close_date,
       (SELECT max(list_max(conclusion_times))::DATE FROM {examinations} e
        WHERE e.lot_entity_id = p.lot_entity_id) AS conclusion_date
FROM purchase p
LEFT JOIN lot_export l ON l.lot_entity_id = p.lot_entity_id
GROUP BY p.purchase_id, p.lot_entity_id
