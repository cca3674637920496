"""CLI entry point, also usable with ``spark-submit``."""

from footfall.cli import main

main()
