"""CLI entry point for `python -m viewlake` and spark-submit."""

from viewlake.cli import main

main()
