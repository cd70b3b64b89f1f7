"""Read-only reports.

Each report has a DataFrame transformation that contains the logic, and a `(spark, data_dir)`
entry point that runs it on a directory of stored tables.
"""
