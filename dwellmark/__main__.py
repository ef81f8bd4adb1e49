"""CLI entry point for ``python -m dwellmark`` and ``spark-submit``."""

import sys

from dwellmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
