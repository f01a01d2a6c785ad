"""Entry point for ``python -m stayput`` and ``spark-submit``."""

from stayput.cli import main

main()
