"""CLI entry point for the corpus jobs: ``python -m fitloom.llm list`` and ``run``."""

from fitloom.cli import main
from fitloom.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
