WITH timeline AS (FROM {forecast_timeline})
SELECT * FROM ({appended})
