WITH spans AS (
    SELECT agent_id, team, CAST(floor(epoch(start_time)) AS BIGINT) AS s, CAST(floor(epoch(end_time)) AS BIGINT) AS e
    FROM team_facts WHERE secs BETWEEN 1 AND 86400
),
pieces AS (
    SELECT *, greatest(s, slot) AS lo, least(e, slot + 86400) AS hi
    FROM (SELECT *, unnest(range(CAST(floor(s / 86400) AS BIGINT) * 86400, e, 86400)) AS slot FROM spans)
),
stretches AS (
    SELECT agent_id, slot, sum(sum(change)) OVER day AS contacts, lead(instant) OVER day - instant AS seconds
    FROM (SELECT agent_id, slot, unnest([lo, hi]) AS instant, unnest([1, -1]) AS change FROM pieces)
    GROUP BY agent_id, slot, instant
    WINDOW day AS (PARTITION BY agent_id, slot ORDER BY instant)
)
SELECT agent_id, CAST(make_timestamp(slot * 1000000) AS DATE) AS work_date,
       CAST(sum(contacts * seconds) AS BIGINT) AS handled_seconds,
       CAST(sum(seconds) FILTER (contacts > 0) AS BIGINT) AS busy_seconds,
       coalesce(max(seconds) FILTER (contacts = 0), 0) AS longest_idle_seconds
FROM stretches
GROUP BY agent_id, slot
