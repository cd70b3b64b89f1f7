WITH contacts AS (
    SELECT customer_id, CAST(date_trunc('week', start_utc) AS DATE) AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM facts WHERE customer_id IS NOT NULL AND start_time IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS size FROM contacts GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(DISTINCT customer_id) AS customers, count(*) AS num_interactions,
       count(DISTINCT customer_id) / any_value(size) AS share_of_cohort
FROM contacts JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since
