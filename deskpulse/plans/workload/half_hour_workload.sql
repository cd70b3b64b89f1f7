WITH spans AS (
    SELECT agent_id, team, CAST(floor(epoch(start_time)) AS BIGINT) AS s, CAST(floor(epoch(end_time)) AS BIGINT) AS e
    FROM team_facts WHERE secs BETWEEN 1 AND 86400
),
pieces AS (
    SELECT *, greatest(s, slot) AS lo, least(e, slot + 1800) AS hi
    FROM (SELECT *, unnest(range(CAST(floor(s / 1800) AS BIGINT) * 1800, e, 1800)) AS slot FROM spans)
)
SELECT team, to_timestamp(slot) AS slot_start,
       count(*) FILTER (lo = s) AS started_interactions,
       count(*) AS active_interactions,
       CAST(sum(hi - lo) AS BIGINT) AS handled_seconds
FROM pieces
GROUP BY team, slot
