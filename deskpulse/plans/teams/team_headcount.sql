WITH versions AS (
    SELECT agent_id, team, NULL AS valid_from FROM kept_agents WHERE agent_id IS NOT NULL
    UNION ALL
    SELECT agent_id, team, valid_from FROM agent_updates WHERE agent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_id, valid_from ORDER BY update_id DESC) = 1
),
moves AS (
    SELECT team, lag(team) OVER history AS old_team, row_number() OVER history = 1 AS is_new,
           CAST(date_trunc('week', make_timestamp(epoch_us(valid_from))) AS DATE) AS week_start
    FROM versions
    WINDOW history AS (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_new OR team IS DISTINCT FROM old_team
),
changes AS (
    SELECT team, week_start, 1 AS change FROM moves
    UNION ALL SELECT old_team, week_start, -1 FROM moves WHERE NOT is_new
),
weeks AS (
    SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week FROM moves
    UNION ALL SELECT NULL
)
SELECT team, week AS week_start,
       count(*) FILTER (change = 1 AND changes.week_start = week) AS moved_in,
       count(*) FILTER (change = -1 AND changes.week_start = week) AS moved_out,
       CAST(coalesce(sum(change) FILTER (changes.week_start IS NULL OR changes.week_start <= week), 0) AS BIGINT)
           AS headcount
FROM changes, weeks
GROUP BY team, week
