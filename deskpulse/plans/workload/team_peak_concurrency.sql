WITH spans AS (
    SELECT agent_id, team, CAST(floor(epoch(start_time)) AS BIGINT) AS s, CAST(floor(epoch(end_time)) AS BIGINT) AS e
    FROM team_facts WHERE secs BETWEEN 1 AND 86400
),
pieces AS (
    SELECT *, greatest(s, slot) AS lo, least(e, slot + 86400) AS hi
    FROM (SELECT *, unnest(range(CAST(floor(s / 86400) AS BIGINT) * 86400, e, 86400)) AS slot FROM spans)
),
at_each_start AS (
    SELECT i.team, i.slot, i.lo, count(*) AS peak_open
    FROM (SELECT DISTINCT team, slot, lo FROM pieces) i
    JOIN pieces p ON p.team IS NOT DISTINCT FROM i.team AND p.slot = i.slot AND p.lo <= i.lo AND i.lo < p.hi
    GROUP BY ALL
)
SELECT team, CAST(make_timestamp(slot * 1000000) AS DATE) AS work_date, peak_open, to_timestamp(lo) AS peak_at
FROM at_each_start
QUALIFY row_number() OVER (PARTITION BY team, slot ORDER BY peak_open DESC, lo) = 1
