WITH versions AS (
    SELECT agent_id, team, NULL AS valid_from FROM kept_agents WHERE agent_id IS NOT NULL
    UNION ALL
    SELECT agent_id, team, valid_from FROM agent_updates WHERE agent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_id, valid_from ORDER BY update_id DESC) = 1
),
transfers AS (
    SELECT agent_id, valid_from
    FROM versions
    WINDOW history AS (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER history > 1 AND team IS DISTINCT FROM lag(team) OVER history
),
contacts AS (
    SELECT secs, resolved, min(epoch_us(start_time) - epoch_us(valid_from)) // 86400000000 AS days
    FROM facts f LEFT JOIN transfers t ON t.agent_id = f.agent_id AND valid_from <= start_time
    WHERE start_time IS NOT NULL
    GROUP BY interaction_id, secs, resolved
)
SELECT CAST(days // 7 AS INTEGER) AS weeks_since_transfer,
       count(*) AS num_interactions, count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration
FROM contacts
GROUP BY weeks_since_transfer
