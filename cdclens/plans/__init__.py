"""Batch jobs: each takes a session and a folder of Parquet tables and returns
its result rows (and writes them where a sink is given)."""
