-- The cleaned inputs that the SQL definitions of the reports start from.
WITH kept_interactions AS (
    SELECT * FROM interactions
    WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id
        ORDER BY agent_id, customer_id NULLS LAST, start_time NULLS LAST, end_time NULLS LAST,
                 issue_type NULLS LAST, resolution NULLS LAST) = 1
),
kept_agents AS (
    SELECT agent_id, coalesce(a.name, 'Unknown') AS name, team, hire_date FROM agents a
    QUALIFY row_number() OVER (
        PARTITION BY agent_id ORDER BY a.name NULLS LAST, team NULLS LAST, hire_date NULLS LAST) = 1
),
kept_supervisors AS (
    SELECT supervisor_id, coalesce(s.name, 'Unknown') AS name, team, hire_date FROM supervisors s
    QUALIFY row_number() OVER (
        PARTITION BY supervisor_id ORDER BY s.name NULLS LAST, team NULLS LAST, hire_date NULLS LAST) = 1
),
facts AS (
    SELECT *,
           CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT) AS secs,
           coalesce(resolution = 'Resolved', false) AS resolved,
           make_timestamp(epoch_us(start_time)) AS start_utc
    FROM kept_interactions
),
team_facts AS (
    SELECT f.*, a.team FROM facts f LEFT JOIN kept_agents a USING (agent_id)
),
journeys AS (
    SELECT *,
           row_number() OVER journey AS step,
           coalesce(epoch_us(start_time) - epoch_us(lag(start_time) OVER journey) <= 604800000000, false) AS follows,
           coalesce(epoch_us(lead(start_time) OVER journey) - epoch_us(start_time) <= 604800000000, false) AS followed,
           lag(agent_id) OVER journey AS previous_agent,
           lag(resolved) OVER journey AS previous_resolved
    FROM facts
    WHERE customer_id IS NOT NULL AND issue_type IS NOT NULL AND start_time IS NOT NULL
    WINDOW journey AS (PARTITION BY customer_id, issue_type ORDER BY start_time, interaction_id)
),
usable_deliveries AS (
    SELECT *,
           CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT) AS secs,
           coalesce(resolution = 'Resolved', false) AS resolved,
           row_number() OVER (PARTITION BY interaction_id ORDER BY ingested_at, delivery_id) = 1 AS is_first,
           row_number() OVER (PARTITION BY interaction_id ORDER BY ingested_at DESC, delivery_id DESC) = 1 AS is_last
    FROM interaction_feed
    WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL
),
last_updates AS (
    SELECT agent_id, coalesce(name, 'Unknown') AS name, team, hire_date FROM agent_updates
    WHERE agent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY valid_from DESC, update_id DESC) = 1
)
