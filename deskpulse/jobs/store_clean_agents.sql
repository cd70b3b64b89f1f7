SELECT * FROM kept_agents
