WITH watched AS (
    SELECT issue_type, resolved,
           lead(CAST(start_utc AS DATE)) OVER (PARTITION BY customer_id, issue_type ORDER BY step) AS back_on,
           coalesce(back_on, max(CAST(start_utc AS DATE)) OVER ()) - CAST(start_utc AS DATE) AS days
    FROM journeys
),
steps AS (
    SELECT issue_type, resolved, days, count(*) AS returned FROM watched WHERE back_on IS NOT NULL GROUP BY ALL
),
risks AS (
    SELECT s.*, count(*) AS at_risk
    FROM steps s JOIN watched w ON w.issue_type = s.issue_type AND w.resolved = s.resolved AND w.days >= s.days
    GROUP BY ALL
)
SELECT issue_type, resolved, CAST(days AS INTEGER) AS days_after, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY issue_type, resolved ORDER BY days) AS share_not_back
FROM risks
