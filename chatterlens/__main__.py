"""Run a job with ``python -m chatterlens``, or by passing this file to ``spark-submit``."""

from chatterlens.cli import main

main()
