WITH steps AS (
    SELECT *,
           lag(state) OVER (PARTITION BY purchase_id ORDER BY logged_at, log_id) AS earlier,
           row_number() OVER (PARTITION BY purchase_id, state ORDER BY logged_at, log_id) AS seen
    FROM {purchase_moves}
), routes AS (
    SELECT string_agg(state, '>' ORDER BY logged_at, log_id) FILTER (seen = 1) AS variant,
           count(*) FILTER (seen > 1 AND state <> earlier) AS came_back
    FROM steps
    GROUP BY purchase_id
)
SELECT variant,
       count(*) AS purchases,
       count(*) FILTER (came_back > 0) AS reworked,
       sum(came_back)::BIGINT AS return_count,
       rank() OVER (ORDER BY count(*) DESC) AS variant_rank
FROM routes
GROUP BY variant
