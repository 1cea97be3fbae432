-- The current row of each purchase, card and date type.
SELECT * FROM forecast_history
WHERE purchase_id IS NOT NULL AND card_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY purchase_id, card_id, date_type ORDER BY version_no DESC NULLS LAST, history_id DESC
) = 1
