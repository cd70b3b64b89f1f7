WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY interaction_id ORDER BY ingested_at NULLS FIRST, delivery_id) = 1 AS is_first
    FROM (SELECT * EXCLUDE (is_first) FROM usable_deliveries UNION ALL BY NAME SELECT * FROM kept_interactions)
),
compared AS (
    SELECT *,
           NOT is_first AND agent_id IS DISTINCT FROM lag(agent_id) OVER history AS new_agent,
           NOT is_first AND customer_id IS DISTINCT FROM lag(customer_id) OVER history AS new_customer,
           NOT is_first AND start_time IS DISTINCT FROM lag(start_time) OVER history AS new_start,
           NOT is_first AND end_time IS DISTINCT FROM lag(end_time) OVER history AS new_end,
           NOT is_first AND issue_type IS DISTINCT FROM lag(issue_type) OVER history AS new_issue,
           NOT is_first AND resolution IS DISTINCT FROM lag(resolution) OVER history AS new_resolution,
           lag(end_time) OVER history IS NULL AS was_open
    FROM versions
    WINDOW history AS (PARTITION BY interaction_id ORDER BY ingested_at NULLS FIRST, delivery_id)
)
SELECT CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS arrival_date,
       CASE WHEN is_first THEN 'first'
            WHEN was_open AND new_end THEN 'closing'
            WHEN new_agent OR new_customer OR new_start OR new_end OR new_issue OR new_resolution THEN 'correction'
            ELSE 'retry' END AS kind,
       count(*) AS deliveries,
       count(*) FILTER (new_agent) AS changed_agent_id,
       count(*) FILTER (new_customer) AS changed_customer_id,
       count(*) FILTER (new_start) AS changed_start_time,
       count(*) FILTER (new_end) AS changed_end_time,
       count(*) FILTER (new_issue) AS changed_issue_type,
       count(*) FILTER (new_resolution) AS changed_resolution
FROM compared WHERE delivery_id IS NOT NULL GROUP BY arrival_date, kind
