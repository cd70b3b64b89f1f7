SELECT agent_id,
       count(*) AS num_interactions,
       count(*) FILTER (resolved) AS resolved_interactions,
       fsum(rate) AS expected_resolved,
       count(*) FILTER (resolved) / nullif(fsum(rate), 0) AS resolution_index
FROM (SELECT *, avg(CAST(resolved AS INT)) OVER (PARTITION BY issue_type) AS rate FROM facts)
GROUP BY agent_id
