"""Entry point for ``python -m starmill`` and ``spark-submit``."""

from starmill.cli import main

main()
