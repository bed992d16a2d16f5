"""CLI entry point for ``python -m skyloom`` and ``spark-submit``."""

import sys

from skyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
