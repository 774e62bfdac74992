"""Command-line entry point for the corpus jobs: ``python -m searchrank.llm list``."""

from searchrank.catalog import discover_jobs
from searchrank.cli import main
from searchrank.llm import jobs

JOBS = discover_jobs(jobs)

if __name__ == "__main__":
    main(jobs=JOBS)
