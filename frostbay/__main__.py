"""Entry point for `python -m frostbay` and for `spark-submit`."""

import sys

from frostbay.cli import main

if __name__ == "__main__":
    sys.exit(main())
