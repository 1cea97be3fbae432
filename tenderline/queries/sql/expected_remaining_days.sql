WITH RECURSIVE steps AS (
    SELECT m.*, c.code AS target, lag(c.code) OVER life AS source, day - lag(day) OVER life AS took
    FROM {purchase_moves} m
    JOIN code_list c ON c.list_name = 'state' AND c.code::VARCHAR = m.state
    WINDOW life AS (PARTITION BY purchase_id ORDER BY logged_at, log_id)
), first_moves AS (
    FROM steps
    WHERE source <> target AND source NOT IN (490, 498, 499)
    QUALIFY row_number() OVER (PARTITION BY purchase_id, source, target ORDER BY logged_at, log_id) = 1
), sweeps AS (
    SELECT 0 AS sweep, owner_code, source AS state_code, count(*) AS moves, 0::DOUBLE AS expected_days
    FROM first_moves
    GROUP BY ALL
    UNION ALL
    SELECT s.sweep + 1, s.owner_code, s.state_code, s.moves, avg(took + coalesce(t.expected_days, 0))
    FROM sweeps s
    JOIN first_moves m ON m.owner_code IS NOT DISTINCT FROM s.owner_code AND m.source = s.state_code
    LEFT JOIN sweeps t ON t.owner_code IS NOT DISTINCT FROM s.owner_code AND t.state_code = m.target
    WHERE s.sweep < 50
    GROUP BY ALL
)
SELECT owner_code, state_code, moves, expected_days FROM sweeps WHERE sweep = 50
