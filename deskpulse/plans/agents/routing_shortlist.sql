WITH records AS (
    SELECT issue_type, agent_id, count(*) AS n, count(*) FILTER (resolved) AS k
    FROM facts WHERE issue_type IS NOT NULL
    GROUP BY issue_type, agent_id
)
SELECT issue_type, agent_id, n AS num_interactions, k / n AS resolution_rate,
       (k + 2 - 2 * sqrt(k / n * (n - k) + 1)) / (n + 4) AS assured_rate,
       CAST(row_number() OVER (PARTITION BY issue_type ORDER BY assured_rate DESC, agent_id) AS INTEGER) AS place
FROM records
WHERE k > 0 AND n >= 5
QUALIFY place <= 5
