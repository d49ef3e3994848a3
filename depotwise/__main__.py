"""Entry point for ``python -m depotwise`` and ``spark-submit``."""

import sys

from depotwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
