WITH landings AS (
    SELECT CAST(floor(epoch(ingested_at) / 60) AS BIGINT) AS minute, count(*) AS landed
    FROM interaction_feed GROUP BY ALL
),
silences AS (
    SELECT lag(minute) OVER (ORDER BY minute) + 1 AS since, minute AS until, landed FROM landings
)
SELECT to_timestamp(since * 60) AS silent_from, to_timestamp(until * 60) AS silent_until,
       until - since AS silent_minutes, count(*) AS held_back, landed AS burst
FROM silences JOIN interaction_feed
  ON epoch(end_time) >= since * 60 AND epoch(end_time) < until * 60 AND end_time <= ingested_at
WHERE until - since >= 15
GROUP BY since, until, landed
HAVING count(*) >= 10
