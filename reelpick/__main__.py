"""CLI entry point for `python -m reelpick` and `spark-submit`."""

from reelpick.cli import main

main()
