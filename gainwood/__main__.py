"""CLI entry point: run ``python -m gainwood``, or pass this file to ``spark-submit``."""

from gainwood.cli import main

main()
