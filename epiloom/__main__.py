"""Entry point for ``python -m epiloom`` and ``spark-submit``."""

import sys

from epiloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
