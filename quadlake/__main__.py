"""Entry point for ``python -m quadlake`` and ``spark-submit``."""

import sys

from quadlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
