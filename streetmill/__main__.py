"""CLI entry point for ``python -m streetmill`` and ``spark-submit``."""

import sys

from streetmill.cli import main

sys.exit(main())
