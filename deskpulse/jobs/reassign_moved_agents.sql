WITH placed AS (
    SELECT f.team AS old_team, CASE WHEN u.agent_id IS NULL THEN f.team ELSE u.team END AS new_team
    FROM team_facts f LEFT JOIN last_updates u ON u.agent_id = f.agent_id
)
SELECT team,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (moved AND NOT is_after) AS moved_out,
       count(*) FILTER (moved AND is_after) AS moved_in,
       count(*) FILTER (is_after) AS rows_after
FROM (SELECT unnest([old_team, new_team]) AS team, unnest([false, true]) AS is_after,
             old_team IS DISTINCT FROM new_team AS moved
      FROM placed)
GROUP BY team
