WITH ids (table_name, key_value, copies, versions) AS (
    SELECT 'interactions', interaction_id, count(*), count(DISTINCT whole_row) FROM interactions whole_row GROUP BY ALL
    UNION ALL
    SELECT 'agents', agent_id, count(*), count(DISTINCT whole_row) FROM agents whole_row GROUP BY ALL
    UNION ALL
    SELECT 'supervisors', supervisor_id, count(*), count(DISTINCT whole_row) FROM supervisors whole_row GROUP BY ALL
)
SELECT *, versions > 1 AS conflicting FROM ids WHERE key_value IS NOT NULL AND copies > 1
