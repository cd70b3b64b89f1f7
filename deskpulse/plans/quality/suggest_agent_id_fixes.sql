WITH ids AS (
    SELECT agent_id,
           translate(trim(agent_id, ' ' || chr(9) || chr(160)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM (SELECT agent_id FROM facts UNION SELECT agent_id FROM kept_agents)
),
unambiguous AS (
    SELECT * FROM kept_agents JOIN ids USING (agent_id)
    QUALIFY plain_id <> '' AND count(*) OVER (PARTITION BY plain_id) = 1
)
SELECT f.agent_id, u.agent_id AS listed_agent_id, u.team, count(*) AS num_interactions
FROM facts f JOIN ids USING (agent_id) JOIN unambiguous u USING (plain_id)
WHERE f.agent_id <> u.agent_id
GROUP BY ALL
