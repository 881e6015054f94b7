"""CLI entry point for ``python -m textsignal`` and ``spark-submit``."""

from textsignal.cli import main

main()
