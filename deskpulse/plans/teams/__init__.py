"""Team-level reports."""
