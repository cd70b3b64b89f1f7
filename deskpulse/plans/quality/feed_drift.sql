WITH both_sides AS (
    SELECT false AS is_recent, customer_id, start_time, end_time, issue_type, secs, resolved FROM facts
    UNION ALL
    SELECT true, customer_id, start_time, end_time, issue_type, secs, resolved FROM usable_deliveries WHERE is_last
),
described AS (
    SELECT is_recent, 'issue_type' AS aspect, issue_type AS value FROM both_sides
    UNION ALL
    SELECT is_recent, 'resolution_status', if(resolved, 'Resolved', 'Not Resolved') FROM both_sides
    UNION ALL
    SELECT is_recent, 'duration',
           CASE WHEN secs <= 0 THEN 'up to 0 min' WHEN secs <= 120 THEN 'up to 2 min'
                WHEN secs <= 300 THEN 'up to 5 min' WHEN secs <= 600 THEN 'up to 10 min'
                WHEN secs <= 1200 THEN 'up to 20 min' WHEN secs <= 3600 THEN 'up to 60 min'
                WHEN secs > 3600 THEN 'longer' END
    FROM both_sides
    UNION ALL
    SELECT is_recent, 'hour_of_day', CAST(hour(make_timestamp(epoch_us(start_time))) AS VARCHAR) FROM both_sides
    UNION ALL
    SELECT is_recent, 'missing_columns',
           concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL), if(start_time IS NULL, 'start_time', NULL),
                     if(end_time IS NULL, 'end_time', NULL), if(issue_type IS NULL, 'issue_type', NULL))
    FROM both_sides
),
shares AS (
    SELECT aspect, value,
           count(*) FILTER (NOT is_recent) / (SELECT nullif(count(*), 0) FROM facts) AS share_before,
           count(*) FILTER (is_recent) / (SELECT nullif(count(*), 0) FROM both_sides WHERE is_recent) AS share_now
    FROM described
    GROUP BY aspect, value
)
SELECT aspect, sum(abs(share_now - share_before)) OVER (PARTITION BY aspect) / 2 AS shifted_share,
       value AS rising_value, share_before, share_now
FROM shares
WHERE share_before IS NOT NULL AND share_now IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY aspect ORDER BY share_now - share_before DESC, value NULLS FIRST) = 1
