"""Command-line entry point for this package's jobs: ``python -m reelrank.llm``."""

from reelrank import cli
from reelrank.llm import jobs

if __name__ == "__main__":
    cli.main(known=cli.jobs([jobs]))
