"""Entry point for ``python -m tonearm`` and ``spark-submit``."""

from tonearm.cli import main

main()
