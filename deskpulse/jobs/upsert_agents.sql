SELECT u.*,
       CASE WHEN k.agent_id IS NULL THEN 'inserted'
            WHEN u IS DISTINCT FROM k THEN 'updated' ELSE 'unchanged' END AS change_type
FROM last_updates u LEFT JOIN kept_agents k ON k.agent_id = u.agent_id
UNION ALL
SELECT *, 'unchanged' FROM kept_agents ANTI JOIN last_updates USING (agent_id)
