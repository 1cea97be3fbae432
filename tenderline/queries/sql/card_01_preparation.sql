WITH rule AS (
    SELECT purchase_id,
           (SELECT max(day) FROM {state_changes}
            WHERE activity_id = purchase_id AND old_text = '413'
              AND activity_type = 27 AND element_code = 1022) AS fact,
           (SELECT max(changed_at)::DATE FROM {money}
            WHERE activity_id = purchase_id AND NOT is_deleted
              AND name IN ('financeimpplan', 'financeforecastprice')) AS anchor,
           3 AS lead_days
    FROM purchase
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
