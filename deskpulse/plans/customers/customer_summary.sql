WITH main_issues AS (
    SELECT customer_id, issue_type AS main_issue FROM facts WHERE issue_type IS NOT NULL
    GROUP BY customer_id, issue_type
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, issue_type) = 1
)
SELECT customer_id,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration,
       count(DISTINCT agent_id) AS num_agents,
       min(start_time) AS first_start, max(start_time) AS last_start, main_issue
FROM facts LEFT JOIN main_issues USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, main_issue
