"""Entry point for ``python -m biotarn`` and ``spark-submit``."""

from biotarn.cli import main

main()
