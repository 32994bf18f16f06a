"""The shop's batch jobs.

Each module contains plain DataFrame transformations, followed by `run_*` entry points that take a
SparkSession and a data directory. Entry points that write also take a `target` output directory.
"""
