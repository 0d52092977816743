"""Runnable jobs: each takes (spark, data_dir), reads the input tables of that folder
and returns the job's result as a DataFrame.

data_dir holds order_events.parquet, menu_items.parquet, daily_weather.parquet and
platform_fees.parquet. Jobs that must store tables (snapshots, exports, published
dashboard tables) write under a fresh folder in the session's checkpoint folder and
return what they wrote, read back.

Some jobs have a reference SQL text beside them (a .sql file named after the job),
written for DuckDB over views named like the input tables; the test suite runs it
against the same tables and compares.
"""
