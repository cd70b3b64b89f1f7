WITH open_run AS (
    SELECT * FROM journeys
    QUALIFY step > coalesce(max(step) FILTER (resolved) OVER (PARTITION BY customer_id, issue_type), 0)
),
backlog AS (
    SELECT customer_id, issue_type, count(*) AS attempts, min(start_time) AS waiting_since,
           arg_max(interaction_id, step) AS last_interaction_id, arg_max(agent_id, step) AS agent_id
    FROM open_run GROUP BY customer_id, issue_type
)
SELECT backlog.*, team FROM backlog LEFT JOIN kept_agents USING (agent_id)
