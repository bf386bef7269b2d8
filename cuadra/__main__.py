"""CLI entry point for ``python -m cuadra`` and ``spark-submit``."""

import sys

from cuadra.cli import main

sys.exit(main())
