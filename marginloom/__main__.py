"""CLI entry point. Run `python -m marginloom` or pass this file to spark-submit."""

import sys

from marginloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
