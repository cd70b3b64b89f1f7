SELECT a.agent_id, a.name AS agent_name, a.team, s.supervisor_id, s.name AS supervisor_name,
       count(f.interaction_id) AS num_interactions, max(f.start_time) AS last_start
FROM kept_agents a
LEFT JOIN kept_supervisors s ON s.team = a.team
LEFT JOIN facts f ON f.agent_id = a.agent_id
WHERE a.agent_id IS NOT NULL
GROUP BY ALL
