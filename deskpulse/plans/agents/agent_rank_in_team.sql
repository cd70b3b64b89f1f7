SELECT agent_id, team,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       CAST(rank() OVER (PARTITION BY team ORDER BY resolution_rate DESC) AS INT) AS team_rank,
       count(*) OVER (PARTITION BY team) AS team_agents,
       sum(count(*) FILTER (resolved)) OVER (PARTITION BY team) / sum(count(*)) OVER (PARTITION BY team)
           AS team_resolution_rate
FROM team_facts WHERE team IS NOT NULL
GROUP BY agent_id, team
