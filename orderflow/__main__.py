"""CLI entry point. Run ``python -m orderflow`` or pass this file to ``spark-submit``."""

from orderflow.cli import main

main()
