SELECT * FROM kept_supervisors
