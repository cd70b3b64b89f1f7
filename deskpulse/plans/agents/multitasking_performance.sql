WITH spans AS (
    SELECT interaction_id, agent_id, secs, resolved, floor(epoch(start_time)) AS s, floor(epoch(end_time)) AS e
    FROM facts WHERE secs BETWEEN 1 AND 86400
),
contacts AS (
    SELECT own.secs, own.resolved, own.agent_id = 'BOT-0001' AS automated, count(*) - 1 AS others_open
    FROM spans own JOIN spans other ON other.agent_id = own.agent_id AND other.s <= own.s AND own.s < other.e
    GROUP BY own.interaction_id, own.agent_id, own.secs, own.resolved
)
SELECT automated, others_open, count(*) AS num_interactions, count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration
FROM contacts
GROUP BY automated, others_open
