"""Entry point for `python -m keyfold` and `spark-submit`."""

import sys

from keyfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
