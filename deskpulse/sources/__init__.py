"""Readers and writers for CSV exports, stored tables, landing folders and scratch space."""
