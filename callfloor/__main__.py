"""CLI entry point for ``python -m callfloor`` and ``spark-submit``."""

import sys

from callfloor.cli import main

if __name__ == "__main__":
    sys.exit(main())
