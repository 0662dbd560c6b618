"""CLI entry point for ``python -m starshelf`` and ``spark-submit``."""

import sys

from starshelf.cli import main

sys.exit(main())
