"""Entry point for ``python -m plantlytics`` and for spark-submit."""

from plantlytics.cli import main

main()
