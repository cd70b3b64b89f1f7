"""Workload reports: interaction volume, arrival patterns and duration."""
