"""CLI entry point for the corpus jobs: ``python -m quotemill.llm JOB DATA_FOLDER --save PATH``."""

from quotemill.cli import main
from quotemill.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, purpose="Prepare a text corpus for language-model training.")
