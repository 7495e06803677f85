"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m tablegate``."""

import sys

from tablegate.cli import main

if __name__ == "__main__":
    sys.exit(main())
