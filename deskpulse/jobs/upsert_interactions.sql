WITH delivered AS (
    SELECT interaction_id, agent_id, customer_id, start_time, end_time, issue_type, resolution
    FROM usable_deliveries WHERE is_last
)
SELECT d.*,
       CASE WHEN k.interaction_id IS NULL THEN 'inserted'
            WHEN d IS DISTINCT FROM k THEN 'updated' ELSE 'unchanged' END AS change_type
FROM delivered d LEFT JOIN kept_interactions k ON k.interaction_id = d.interaction_id
UNION ALL
SELECT *, 'unchanged' FROM kept_interactions ANTI JOIN delivered USING (interaction_id)
