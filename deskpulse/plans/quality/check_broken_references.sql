SELECT 'unknown_agent' AS problem, agent_id AS key_value, count(*) AS num_interactions
FROM facts ANTI JOIN kept_agents USING (agent_id)
GROUP BY agent_id
UNION ALL
SELECT 'agent_without_team', agent_id, count(interaction_id)
FROM kept_agents LEFT JOIN facts USING (agent_id)
WHERE agent_id IS NOT NULL AND team IS NULL
GROUP BY agent_id
UNION ALL
SELECT 'team_without_supervisor', team, count(interaction_id)
FROM kept_agents LEFT JOIN facts USING (agent_id) ANTI JOIN kept_supervisors USING (team)
WHERE agent_id IS NOT NULL AND team IS NOT NULL
GROUP BY team
