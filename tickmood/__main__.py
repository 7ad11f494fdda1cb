"""CLI entry point for ``python -m tickmood``."""

import sys

from tickmood.cli import main

if __name__ == "__main__":
    sys.exit(main())
