"""Entry point for ``python -m scoopmart`` and ``spark-submit``."""

import sys

from scoopmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
