WITH contacts AS (
    SELECT agent_id, secs, resolved, date_trunc('hour', start_utc) AS hour FROM facts WHERE start_time IS NOT NULL
),
hours AS (SELECT DISTINCT agent_id, hour FROM contacts),
shifts AS (
    SELECT agent_id, hour AS began FROM hours own
    WHERE NOT EXISTS (
        SELECT 1 FROM hours other
        WHERE other.agent_id = own.agent_id AND date_diff('hour', other.hour, own.hour) BETWEEN 1 AND 4)
)
SELECT contacts.agent_id = 'BOT-0001' AS automated,
       CAST(CASE WHEN contacts.agent_id != 'BOT-0001' THEN date_diff('hour', began, hour) + 1 END AS INTEGER)
           AS hour_of_shift,
       count(*) AS num_interactions, count(*) FILTER (resolved) / count(*) AS resolution_rate,
       sum(secs) / count(secs) / 60 AS avg_interaction_duration
FROM contacts ASOF JOIN shifts ON contacts.agent_id = shifts.agent_id AND hour >= began
GROUP BY automated, hour_of_shift
