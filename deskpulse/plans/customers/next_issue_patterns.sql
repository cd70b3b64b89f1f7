SELECT issue_type, next_issue, count(*) AS follow_ups, count(*) / any_value(contacts) AS share_of_issue
FROM (
    SELECT issue_type,
           lead(issue_type) OVER customer AS next_issue,
           epoch_us(lead(start_time) OVER customer) - epoch_us(start_time) AS gap,
           count(*) OVER (PARTITION BY issue_type) AS contacts
    FROM journeys
    WINDOW customer AS (PARTITION BY customer_id ORDER BY start_time, interaction_id)
)
WHERE next_issue <> issue_type AND gap <= 604800000000
GROUP BY issue_type, next_issue
