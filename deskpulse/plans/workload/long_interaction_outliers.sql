WITH quartiles AS (
    SELECT issue_type, ascending[(n + 3) // 4] AS q1, ascending[(3 * n + 3) // 4] AS q3
    FROM (SELECT issue_type, count(*) AS n, list(secs ORDER BY secs) AS ascending
          FROM facts WHERE secs IS NOT NULL GROUP BY issue_type)
)
SELECT interaction_id, agent_id, f.issue_type, secs AS duration_seconds, q3 + 3 * (q3 - q1) AS limit_seconds
FROM facts f JOIN quartiles q ON q.issue_type IS NOT DISTINCT FROM f.issue_type
WHERE secs > limit_seconds
