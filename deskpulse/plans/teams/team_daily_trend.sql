SELECT team, start_date,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       CAST(sum(count(*)) OVER week AS BIGINT) AS interactions_7d,
       sum(count(*) FILTER (resolved)) OVER week / sum(count(*)) OVER week AS resolution_rate_7d
FROM (SELECT *, CAST(start_utc AS DATE) AS start_date FROM team_facts WHERE start_time IS NOT NULL)
GROUP BY team, start_date
WINDOW week AS (PARTITION BY team ORDER BY start_date RANGE INTERVAL 6 DAYS PRECEDING)
