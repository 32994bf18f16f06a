import sys

from shoptally.catalog import discover_jobs
from shoptally.cli import main
from shoptally.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
