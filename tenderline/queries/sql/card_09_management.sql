WITH rule AS (
    SELECT purchase_id,
           (SELECT max(day) FROM {flags_set}
            WHERE activity_id = purchase_id AND field IN ('isapprovedcurator', 'isapprovedave')
              AND (is_approved_ave OR is_approved_curator)) AS fact,
           greatest(est[12], coalesce(est[8], est[7])) AS anchor
    FROM ({purchases})
)
SELECT * EXCLUDE (card_url) FROM ({outcome})
