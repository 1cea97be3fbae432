WITH rule AS (
    SELECT purchase_id,
           (SELECT max(logged_at)::DATE FROM {authorized_events}
            WHERE activity_id = purchase_id AND flag = 'isapprovedplanpurchase' AND is_authorized
              AND is_approved_plan_purchase) AS fact,
           greatest(est[7], est[8], est[9], est[12]) AS anchor
    FROM ({purchases})
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
