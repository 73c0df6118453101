"""CLI entry point for ``python -m gridomen`` and ``spark-submit``."""

import sys

from gridomen.cli import main

if __name__ == "__main__":
    sys.exit(main())
