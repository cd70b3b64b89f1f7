WITH merged AS (
    SELECT agent_id, start_time, secs, resolved FROM usable_deliveries WHERE is_last
    UNION ALL
    SELECT agent_id, start_time, secs, resolved FROM facts ANTI JOIN usable_deliveries USING (interaction_id)
)
SELECT CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS start_date,
       count(*) FILTER (NOT is_after) AS num_before,
       count(*) FILTER (is_after) AS num_after,
       count(*) FILTER (resolved AND NOT is_after) AS resolved_before,
       count(*) FILTER (resolved AND is_after) AS resolved_after
FROM (SELECT start_time, resolved, false AS is_after FROM facts UNION ALL SELECT start_time, resolved, true FROM merged)
WHERE start_time IS NOT NULL
GROUP BY start_date
HAVING num_before <> num_after OR resolved_before <> resolved_after
