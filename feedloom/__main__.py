"""CLI entry point for ``python -m feedloom`` and ``spark-submit``."""

import sys

from feedloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
