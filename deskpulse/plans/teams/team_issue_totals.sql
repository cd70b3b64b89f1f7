SELECT ['team_issue', 'team', 'issue', 'all'][grouping(team, issue_type) + 1] AS grain, team, issue_type,
       count(*) AS num_interactions,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(*) FILTER (resolved) AS resolved_interactions,
       count(*) AS total_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate
FROM team_facts
GROUP BY CUBE (team, issue_type)
HAVING count(*) > 0
