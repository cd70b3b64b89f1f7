WITH cells AS (
    SELECT team, CAST(date_trunc('week', start_utc) AS DATE) AS week, issue_type,
           count(*) AS handled, avg(CAST(resolved AS INTEGER)) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY team, week) AS weight
    FROM team_facts WHERE start_time IS NOT NULL
    GROUP BY team, week, issue_type
),
pairs AS (
    SELECT CASE WHEN n.week IS NULL THEN b.team ELSE n.team END AS team, coalesce(n.week, b.week + 7) AS week_start,
           n.handled, b.handled AS handled_before,
           coalesce(n.weight, 0) AS w1, coalesce(b.weight, 0) AS w0,
           coalesce(n.rate, b.rate) AS r1, coalesce(b.rate, n.rate) AS r0
    FROM cells n FULL JOIN cells b
      ON n.team IS NOT DISTINCT FROM b.team AND n.issue_type IS NOT DISTINCT FROM b.issue_type AND n.week = b.week + 7
)
SELECT team, week_start, CAST(sum(handled) AS BIGINT) AS num_interactions, sum(w1 * r1) AS resolution_rate,
       sum(w1 * r1) - sum(w0 * r0) AS rate_change,
       sum((w1 - w0) * (r1 + r0) / 2) AS mix_effect,
       sum((r1 - r0) * (w1 + w0) / 2) AS handling_effect
FROM pairs GROUP BY team, week_start
HAVING count(handled) > 0 AND count(handled_before) > 0
