-- One row per examination of a lot.
SELECT lot_entity_id, e.*
FROM (SELECT lot_entity_id, unnest(examinations) AS e FROM lot_export)
WHERE e IS NOT NULL
