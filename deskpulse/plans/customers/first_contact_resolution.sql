SELECT team,
       count(*) AS first_contacts,
       count(*) FILTER (resolved) AS marked_resolved,
       count(*) FILTER (resolved AND NOT followed) AS stayed_resolved,
       stayed_resolved / first_contacts AS first_contact_rate
FROM journeys LEFT JOIN kept_agents USING (agent_id)
WHERE NOT follows
GROUP BY team
