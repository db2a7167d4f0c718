"""Entry point for ``python -m seatledger`` and for ``spark-submit``."""

import sys

from seatledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
