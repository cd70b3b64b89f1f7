SELECT giver.team AS from_team, taker.team AS to_team,
       count(*) AS handoffs,
       count(*) FILTER (resolved) AS resolved_after,
       count(*) / sum(count(*)) OVER (PARTITION BY giver.team) AS share_of_source
FROM journeys j
LEFT JOIN kept_agents giver ON giver.agent_id = j.previous_agent
LEFT JOIN kept_agents taker ON taker.agent_id = j.agent_id
WHERE follows AND NOT previous_resolved AND previous_agent <> j.agent_id
GROUP BY giver.team, taker.team
