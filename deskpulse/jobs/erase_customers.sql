WITH marked AS (
    SELECT *,
           coalesce(customer_id IN (SELECT customer_id FROM facts WHERE issue_type = 'Data Request'), false)
               AS erased
    FROM team_facts
)
SELECT interaction_id, agent_id, CASE WHEN NOT erased THEN customer_id END AS customer_id, start_time, end_time,
       issue_type, CASE WHEN resolved OR NOT erased THEN resolution END AS resolution, team
FROM marked
