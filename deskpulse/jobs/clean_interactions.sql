SELECT * FROM kept_interactions
