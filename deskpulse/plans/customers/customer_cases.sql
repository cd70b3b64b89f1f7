WITH numbered AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY customer_id, issue_type ORDER BY step) AS case_no
    FROM journeys
)
SELECT arg_min(interaction_id, step) AS case_id, customer_id, issue_type,
       min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS num_interactions, count(DISTINCT agent_id) AS num_agents,
       arg_max(resolved, step) AS resolved
FROM numbered
GROUP BY customer_id, issue_type, case_no
