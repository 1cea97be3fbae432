SELECT log_id, activity_id, field AS flag, account, logged_at,
       EXISTS (
           FROM user_account u
           WHERE lower(rtrim(u.account)) = f.account AND NOT u.is_deleted
             AND list_has_any(u.group_codes, if(f.field = 'iskpgzchecked', [61, 62, 63], [42]))
       ) OR (
           field = 'isapprovedplanpurchase' AND coalesce(account, '') IN (
               'org\planner1', 'org\planner2', 'org\planner3', 'org\planner4', 'org\planner5'
           )
       ) AS is_authorized
FROM {flags_set} f
WHERE field IN ('iskpgzchecked', 'isapprovedplanpurchase')
