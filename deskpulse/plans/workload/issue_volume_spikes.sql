WITH daily AS (
    SELECT issue_type, CAST(start_utc AS DATE) AS start_date,
           count(*) AS num_interactions,
           count(*) FILTER (resolved) / count(*) AS resolution_rate
    FROM facts WHERE start_time IS NOT NULL AND issue_type IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(num_interactions), 0) FROM daily p
               WHERE p.issue_type = d.issue_type AND d.start_date - p.start_date IN (7, 14, 21)) AS earlier
    FROM daily d
)
SELECT * EXCLUDE (earlier), earlier / 3 AS baseline
FROM compared
WHERE start_date >= (SELECT min(start_date) + 21 FROM daily) AND 3 * num_interactions >= 2 * earlier + 15
