"""CLI entry point for the corpus queries: ``python -m cuadra.llm NAME --data FOLDER``."""

import sys
from collections.abc import Sequence

from cuadra import cli
from cuadra.discovery import discover_queries
from cuadra.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query, show or write its result, and return the exit code."""
    return cli.main(argv, discover_queries(queries))


if __name__ == "__main__":
    sys.exit(main())
