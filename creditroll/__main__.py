"""Entry point for `python -m creditroll` and for `spark-submit`."""

from creditroll.cli import main

main()
