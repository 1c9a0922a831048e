"""Entry point for ``python -m siltgate`` and ``spark-submit``."""

import sys

from siltgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
