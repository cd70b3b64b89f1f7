SELECT interaction_id, agent_id, name AS agent_name, team, start_time,
       secs / 60 AS interaction_duration,
       CASE WHEN resolved THEN 'Resolved' ELSE 'Not Resolved' END AS resolution_status
FROM facts JOIN kept_agents USING (agent_id)
WHERE team = '02'
