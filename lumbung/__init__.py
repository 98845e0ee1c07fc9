"""Spark-native dimensional warehouse for academic records.

Sources are read with declared schemas, dimensions are kept with type 1
upserts and type 2 history, facts are fully refreshed, every table is
published atomically, and KPI, report and data-quality jobs run on the
result.  See README.md for the job list.
"""
