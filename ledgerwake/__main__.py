"""CLI entry point for ``python -m ledgerwake`` and ``spark-submit``."""

import sys

from ledgerwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
