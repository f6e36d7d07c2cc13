"""Entry point of ``python -m vacantia``, and the application file for spark-submit."""

import sys

from vacantia.cli import main

if __name__ == "__main__":
    sys.exit(main())
