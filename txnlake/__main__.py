"""Entry point for ``python -m txnlake`` and for ``spark-submit``."""

import sys

from txnlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
