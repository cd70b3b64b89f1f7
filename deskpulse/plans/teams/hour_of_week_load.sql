SELECT team, CAST(isodow(start_utc) AS INT) AS iso_weekday, CAST(hour(start_utc) AS INT) AS hour_of_day,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) / sum(count(*)) OVER (PARTITION BY team) AS share_of_team
FROM team_facts WHERE start_time IS NOT NULL
GROUP BY team, iso_weekday, hour_of_day
