SELECT interaction_id, agent_id, name AS agent_name, team, customer_id, start_time, issue_type,
       secs / 60 AS interaction_duration,
       CASE WHEN resolved THEN 'Resolved' ELSE 'Not Resolved' END AS resolution_status
FROM facts LEFT JOIN kept_agents USING (agent_id)
WHERE agent_id = 'AG0000002'
