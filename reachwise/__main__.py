"""CLI entry point for ``python -m reachwise``."""

import sys

from reachwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
