"""CLI entry point for ``python -m feedlake`` and ``spark-submit``."""

import sys

from feedlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
