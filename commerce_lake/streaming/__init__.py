"""Structured Streaming jobs: continuous bronze ingest, live marts, keyed
upserts, incremental gold refresh and event-time windows.

Every job keeps its progress in a checkpoint folder and writes through
exactly-once sinks (the Parquet file sink, or ``foreachBatch`` writes that
replace a folder named after the batch id), so a stopped job started again
resumes without losing or repeating rows.
"""
