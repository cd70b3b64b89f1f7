SELECT batch_id,
       count(*) AS deliveries,
       count(interaction_id || agent_id) AS complete_rows,
       count(interaction_id) FILTER (end_time >= start_time AND agent_id IN (SELECT agent_id FROM agents))
           AS consistent_rows,
       complete_rows * 100 / deliveries AS complete_pct,
       consistent_rows * 100 / deliveries AS consistent_pct
FROM interaction_feed
GROUP BY batch_id
