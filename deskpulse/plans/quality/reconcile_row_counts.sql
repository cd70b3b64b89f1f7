SELECT (SELECT count(*) FROM interactions) AS raw_rows,
       (SELECT count(*) FROM interactions WHERE interaction_id IS NULL OR agent_id IS NULL) AS missing_id_rows,
       (SELECT count(interaction_id) - count(DISTINCT interaction_id) FROM interactions WHERE agent_id IS NOT NULL)
           AS repeat_rows,
       count(DISTINCT interaction_id) AS clean_rows,
       count(*) - count(s.name) AS unsupervised_rows,
       count(*) AS enriched_rows,
       count(supervisor_id) AS report_rows
FROM team_facts LEFT JOIN kept_supervisors s USING (team)
