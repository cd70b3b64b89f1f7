"""Batch jobs that write tables: ingestion, report publishing, and upserts of late or corrected records."""
