WITH flagged AS (
    SELECT *, coalesce(epoch_us(start_time) - epoch_us(lag(start_time) OVER w) > 1800000000, true) AS opens
    FROM usable_deliveries WHERE is_first AND customer_id IS NOT NULL AND start_time IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_time)
)
SELECT customer_id, min(start_time) AS session_start, max(start_time) AS last_start,
       count(*) AS num_interactions, count(*) FILTER (resolved) AS resolved_interactions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY start_time) AS session_no FROM flagged)
GROUP BY customer_id, session_no
