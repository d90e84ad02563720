"""CLI entry point for ``python -m squadledger`` and ``spark-submit``."""

import sys

from squadledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
