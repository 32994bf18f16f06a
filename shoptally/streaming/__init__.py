"""Restartable Structured Streaming versions of the jobs.

A feed is an export's `<table>.parquet` folder that continuously receives new files. Each
`run_stream_*` entry point processes the available files and returns the resulting table; rerunning
it with the same `target` resumes where it stopped. See `TriggerConfig` to run indefinitely.
"""
