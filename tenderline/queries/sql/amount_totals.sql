SELECT p.purchase_id,
       sum(money_value) FILTER (name = 'financeimpplan') AS plan_total,
       sum(money_value) FILTER (name = 'financeforecastprice') AS forecast_total,
       sum(money_value) FILTER (name = 'financeimpteowithoutreductionfactor') AS estimate_total,
       count(*) FILTER (
           name IN ('financeimpplan', 'financeforecastprice', 'financeimpteowithoutreductionfactor')
       ) AS value_rows
FROM purchase p
LEFT JOIN {money} m ON m.activity_id = p.purchase_id AND NOT m.is_deleted
GROUP BY p.purchase_id
