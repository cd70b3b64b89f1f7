WITH profile (table_name, column_name, row_count, null_count, distinct_count,
              blank_count, max_length, min_time, max_time) AS (
    SELECT 'interactions', 'interaction_id', count(*), count(*) - count(interaction_id), count(DISTINCT interaction_id),
           count(*) FILTER (trim(interaction_id, ' ') = ''), CAST(max(length(interaction_id)) AS INT), NULL, NULL
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'agent_id', count(*), count(*) - count(agent_id), count(DISTINCT agent_id),
           count(*) FILTER (trim(agent_id, ' ') = ''), CAST(max(length(agent_id)) AS INT), NULL, NULL
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
           count(*) FILTER (trim(customer_id, ' ') = ''), CAST(max(length(customer_id)) AS INT), NULL, NULL
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'start_time', count(*), count(*) - count(start_time), count(DISTINCT start_time),
           NULL, NULL, min(start_time), max(start_time)
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'end_time', count(*), count(*) - count(end_time), count(DISTINCT end_time),
           NULL, NULL, min(end_time), max(end_time)
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'issue_type', count(*), count(*) - count(issue_type), count(DISTINCT issue_type),
           count(*) FILTER (trim(issue_type, ' ') = ''), CAST(max(length(issue_type)) AS INT), NULL, NULL
    FROM interactions
    UNION ALL
    SELECT 'interactions', 'resolution', count(*), count(*) - count(resolution), count(DISTINCT resolution),
           count(*) FILTER (trim(resolution, ' ') = ''), CAST(max(length(resolution)) AS INT), NULL, NULL
    FROM interactions
    UNION ALL
    SELECT 'agents', 'agent_id', count(*), count(*) - count(agent_id), count(DISTINCT agent_id),
           count(*) FILTER (trim(agent_id, ' ') = ''), CAST(max(length(agent_id)) AS INT), NULL, NULL
    FROM agents
    UNION ALL
    SELECT 'agents', 'name', count(*), count(*) - count(name), count(DISTINCT name),
           count(*) FILTER (trim(name, ' ') = ''), CAST(max(length(name)) AS INT), NULL, NULL
    FROM agents
    UNION ALL
    SELECT 'agents', 'team', count(*), count(*) - count(team), count(DISTINCT team),
           count(*) FILTER (trim(team, ' ') = ''), CAST(max(length(team)) AS INT), NULL, NULL
    FROM agents
    UNION ALL
    SELECT 'agents', 'hire_date', count(*), count(*) - count(hire_date), count(DISTINCT hire_date),
           NULL, NULL, min(hire_date), max(hire_date)
    FROM agents
    UNION ALL
    SELECT 'supervisors', 'supervisor_id', count(*), count(*) - count(supervisor_id), count(DISTINCT supervisor_id),
           count(*) FILTER (trim(supervisor_id, ' ') = ''), CAST(max(length(supervisor_id)) AS INT), NULL, NULL
    FROM supervisors
    UNION ALL
    SELECT 'supervisors', 'name', count(*), count(*) - count(name), count(DISTINCT name),
           count(*) FILTER (trim(name, ' ') = ''), CAST(max(length(name)) AS INT), NULL, NULL
    FROM supervisors
    UNION ALL
    SELECT 'supervisors', 'team', count(*), count(*) - count(team), count(DISTINCT team),
           count(*) FILTER (trim(team, ' ') = ''), CAST(max(length(team)) AS INT), NULL, NULL
    FROM supervisors
    UNION ALL
    SELECT 'supervisors', 'hire_date', count(*), count(*) - count(hire_date), count(DISTINCT hire_date),
           NULL, NULL, min(hire_date), max(hire_date)
    FROM supervisors
)
SELECT * FROM profile
