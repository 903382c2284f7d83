"""CLI for the corpus jobs: ``python -m nightledger.llm JOB DATA_DIR [options]``."""

from nightledger import cli
from nightledger.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs([jobs]))
