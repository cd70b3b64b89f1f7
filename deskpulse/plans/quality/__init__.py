"""Data quality checks for the assumptions that the dashboards depend on."""
