"""Entry point for ``python -m centflow``."""

import sys

from centflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
