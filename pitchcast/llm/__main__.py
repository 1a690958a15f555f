"""Entry point for ``python -m pitchcast.llm``."""

import sys

from pitchcast.cli import collect_jobs, main
from pitchcast.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=collect_jobs([queries])))
