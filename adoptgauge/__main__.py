"""CLI entry point for `python -m adoptgauge` and spark-submit."""

import sys

from adoptgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
