WITH versions AS (
    SELECT agent_id, team, valid_from FROM agent_updates
    QUALIFY row_number() OVER (PARTITION BY agent_id, valid_from ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT agent_id, team, NULL FROM kept_agents
),
moves AS (
    SELECT * FROM versions WHERE agent_id IS NOT NULL
    WINDOW w AS (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR team IS DISTINCT FROM lag(team) OVER w
)
SELECT agent_id, CAST(row_number() OVER w AS INT) AS period_no, team, valid_from, lead(valid_from) OVER w AS valid_to
FROM moves
WINDOW w AS (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)
