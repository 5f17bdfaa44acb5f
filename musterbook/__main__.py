"""CLI entry point. Run ``python -m musterbook`` or pass this file to ``spark-submit``."""

import sys

from musterbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
