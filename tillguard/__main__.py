"""CLI entry point for ``python -m tillguard`` and ``spark-submit``."""

import sys

from tillguard.cli import main

sys.exit(main())
