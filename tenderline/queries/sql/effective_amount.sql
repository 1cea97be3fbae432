WITH newest AS (
    SELECT activity_id AS purchase_id, name
    FROM {money}
    WHERE NOT is_deleted AND changed_at IS NOT NULL
      AND name IN ('financeimpplan', 'financeforecastprice')
    QUALIFY row_number() OVER (
        PARTITION BY activity_id ORDER BY changed_at DESC, name = 'financeimpplan' DESC
    ) = 1
)
SELECT purchase_id,
       if(name = 'financeimpplan', 'FinanceIMPPlan', 'FinanceForecastPrice') AS amount_name,
       if(name = 'financeimpplan', plan_total, forecast_total) AS amount,
       1 + (amount >= 3000000)::INT + (amount >= 10000000)::INT + (amount >= 50000000)::INT
         + (amount >= 100000000)::INT + (amount > 500000000)::INT AS band,
       CASE WHEN band = 3 THEN 7 WHEN band > 3 THEN 13 END AS examination_days,
       if(band = 4, 10, 6) AS notice_days
FROM {amount_totals} t
LEFT JOIN newest USING (purchase_id)
