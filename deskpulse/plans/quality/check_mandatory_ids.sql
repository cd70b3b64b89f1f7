WITH counts (table_name, total_rows, complete_rows, blank_id_rows) AS (
    SELECT 'interactions', count(*), count(interaction_id || agent_id),
           count(interaction_id || agent_id) FILTER (trim(interaction_id, ' ') = '' OR trim(agent_id, ' ') = '')
    FROM interactions
    UNION ALL
    SELECT 'agents', count(*), count(agent_id), count(*) FILTER (trim(agent_id, ' ') = '') FROM agents
    UNION ALL
    SELECT 'supervisors', count(*), count(supervisor_id), count(*) FILTER (trim(supervisor_id, ' ') = '')
    FROM supervisors
)
SELECT *, complete_rows * 100 / nullif(total_rows, 0) AS complete_pct FROM counts
