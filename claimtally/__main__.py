"""Entry point for ``python -m claimtally`` and for ``spark-submit``."""

import sys

from claimtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
