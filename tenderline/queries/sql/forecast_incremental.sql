SELECT * FROM {forecast_refresh} SEMI JOIN {changed_purchases} USING (purchase_id)
