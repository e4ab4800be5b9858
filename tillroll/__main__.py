"""Entry point for `python -m tillroll` and spark-submit."""

from tillroll.cli import main

main()
