SELECT agent_id,
       CAST(row_number() OVER (PARTITION BY agent_id ORDER BY start_time DESC NULLS LAST, interaction_id) AS INT)
           AS recency,
       interaction_id, customer_id, start_time, issue_type,
       secs / 60 AS interaction_duration,
       CASE WHEN resolved THEN 'Resolved' ELSE 'Not Resolved' END AS resolution_status
FROM facts
QUALIFY recency <= 20
