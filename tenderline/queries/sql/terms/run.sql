-- The rows of a run, up to and including each purchase's first error. Each step shows its card
-- the history with the rows of all earlier steps added as the newest versions.
WITH after_0 AS (FROM forecast_history),
after_1 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_0) FROM forecast_history UNION ALL BY NAME
    SELECT *, 1 AS card_id, 2147483647 AS version_no, 1 AS step FROM ({card_01_preparation})
), after_2 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_1) FROM forecast_history UNION ALL BY NAME
    SELECT *, 2 AS card_id, 2147483647 AS version_no, 2 AS step FROM ({card_02_back_office})
), after_3 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_2) FROM forecast_history UNION ALL BY NAME
    SELECT *, 3 AS card_id, 2147483647 AS version_no, 3 AS step FROM ({card_03_specification})
), after_4 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_3) FROM forecast_history UNION ALL BY NAME
    SELECT *, 4 AS card_id, 2147483647 AS version_no, 4 AS step FROM ({card_04_classifier_check})
), after_5 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_4) FROM forecast_history UNION ALL BY NAME
    SELECT *, 5 AS step FROM ({marker_cards}) WHERE card_id = 5
), after_6 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_5) FROM forecast_history UNION ALL BY NAME
    SELECT *, 6 AS card_id, 2147483647 AS version_no, 6 AS step FROM ({card_06_price_approval})
), after_7 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_6) FROM forecast_history UNION ALL BY NAME
    SELECT *, 7 AS card_id, 2147483647 AS version_no, 7 AS step FROM ({card_07_documents})
), after_8 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_7) FROM forecast_history UNION ALL BY NAME
    SELECT *, 8 AS card_id, 2147483647 AS version_no, 8 AS step FROM ({card_08_budget_group})
), after_12 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_8) FROM forecast_history UNION ALL BY NAME
    SELECT *, 12 AS card_id, 2147483647 AS version_no, 9 AS step FROM ({card_12_change_request})
), after_9 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_12) FROM forecast_history UNION ALL BY NAME
    SELECT *, 9 AS card_id, 2147483647 AS version_no, 10 AS step FROM ({card_09_management})
), after_10 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_9) FROM forecast_history UNION ALL BY NAME
    SELECT *, 10 AS card_id, 2147483647 AS version_no, 11 AS step FROM ({card_10_schedule_inclusion})
), after_11 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_10) FROM forecast_history UNION ALL BY NAME
    SELECT *, 11 AS card_id, 2147483647 AS version_no, 12 AS step FROM ({card_11_lot_export})
), after_14 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_11) FROM forecast_history UNION ALL BY NAME
    SELECT *, 14 AS card_id, 2147483647 AS version_no, 13 AS step FROM ({card_14_executive_review})
), after_15 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_14) FROM forecast_history UNION ALL BY NAME
    SELECT *, 15 AS card_id, 2147483647 AS version_no, 14 AS step FROM ({card_15_oversight})
), after_16 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_15) FROM forecast_history UNION ALL BY NAME
    SELECT *, 16 AS card_id, 2147483647 AS version_no, 15 AS step FROM ({card_16_examination})
), after_19 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_16) FROM forecast_history UNION ALL BY NAME
    SELECT *, 19 AS card_id, 2147483647 AS version_no, 16 AS step FROM ({card_19_mayor})
), after_20 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_19) FROM forecast_history UNION ALL BY NAME
    SELECT *, 20 AS card_id, 2147483647 AS version_no, 17 AS step FROM ({card_20_change_request})
), after_21 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_20) FROM forecast_history UNION ALL BY NAME
    SELECT *, 18 AS step FROM ({marker_cards}) WHERE card_id = 21
), after_22 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_21) FROM forecast_history UNION ALL BY NAME
    SELECT *, 22 AS card_id, 2147483647 AS version_no, 19 AS step FROM ({card_22_schedule_published})
), after_23 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_22) FROM forecast_history UNION ALL BY NAME
    SELECT *, 23 AS card_id, 2147483647 AS version_no, 20 AS step FROM ({card_23_notice_published})
), after_25 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_23) FROM forecast_history UNION ALL BY NAME
    SELECT *, 21 AS step FROM ({marker_cards}) WHERE card_id = 25
), after_26 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_25) FROM forecast_history UNION ALL BY NAME
    SELECT *, 26 AS card_id, 2147483647 AS version_no, 22 AS step FROM ({card_26_bids_close})
), after_27 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_26) FROM forecast_history UNION ALL BY NAME
    SELECT *, 27 AS card_id, 2147483647 AS version_no, 23 AS step FROM ({card_27_final_protocol})
), after_28 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_27) FROM forecast_history UNION ALL BY NAME
    SELECT *, 24 AS step FROM ({marker_cards}) WHERE card_id = 28
), after_29 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_28) FROM forecast_history UNION ALL BY NAME
    SELECT *, 29 AS card_id, 2147483647 AS version_no, 25 AS step FROM ({card_29_draft_contract})
), after_30 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_29) FROM forecast_history UNION ALL BY NAME
    SELECT *, 30 AS card_id, 2147483647 AS version_no, 26 AS step FROM ({card_30_contract_signed})
), after_31 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_30) FROM forecast_history UNION ALL BY NAME
    SELECT *, 27 AS step FROM ({marker_cards}) WHERE card_id = 31
), after_32 AS MATERIALIZED (
    WITH forecast_history AS (FROM after_31) FROM forecast_history UNION ALL BY NAME
    SELECT *, 32 AS card_id, 2147483647 AS version_no, 28 AS step FROM ({card_32_execution})
), made AS (
    SELECT r.* FROM after_32 r
    JOIN {eligibility} e USING (purchase_id)
    WHERE step IS NOT NULL AND (status = 'eligible' OR (status = 'no_price' AND card_id = 5))
)
SELECT * FROM made
QUALIFY count(error) OVER (
    PARTITION BY purchase_id ORDER BY step, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
