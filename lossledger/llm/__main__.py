"""Command-line entry point for the corpus jobs: ``python -m lossledger.llm JOB SOURCE``."""

from lossledger.cli import find_module_jobs, main
from lossledger.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs), program="lossledger.llm")
