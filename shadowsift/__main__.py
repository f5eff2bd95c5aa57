"""CLI entry point for `python -m shadowsift` and `spark-submit`."""

import sys

from shadowsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
