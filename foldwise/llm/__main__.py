"""CLI entry point: ``python -m foldwise.llm QUERY --input FOLDER --output FOLDER``."""

from __future__ import annotations

from foldwise.__main__ import main
from foldwise.plans.catalog import all_jobs

QUERIES = all_jobs(["foldwise.llm.queries"])

if __name__ == "__main__":
    main(jobs=QUERIES)
