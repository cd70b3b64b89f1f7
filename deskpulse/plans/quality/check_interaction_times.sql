SELECT interaction_id, problem, agent_id, secs / 60 AS interaction_duration
FROM (SELECT *,
             unnest(['missing_start', 'missing_end', 'negative', 'over_24_hours', 'before_hire']) AS problem,
             unnest([start_time IS NULL, end_time IS NULL, secs < 0, secs > 86400, start_time < hire_date]) AS applies
      FROM facts LEFT JOIN kept_agents USING (agent_id))
WHERE applies
