"""Entry point for ``python -m claimlake`` and for ``spark-submit``."""

import sys

from claimlake.cli import main

sys.exit(main())
