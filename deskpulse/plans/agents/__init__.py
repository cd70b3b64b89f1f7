"""Agent-level reports."""
