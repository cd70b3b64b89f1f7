SELECT interaction_id, agent_id, customer_id, start_time, end_time, issue_type, resolution,
       a.name AS agent_name, a.team, s.supervisor_id, s.name AS supervisor_name, s.hire_date,
       secs / 60 AS interaction_duration,
       CASE WHEN resolved THEN 'Resolved' ELSE 'Not Resolved' END AS resolution_status
FROM facts
LEFT JOIN kept_agents a USING (agent_id)
LEFT JOIN kept_supervisors s ON s.team = a.team
