"""CLI entry point. Run with `python -m lastfive`, or pass this file to `spark-submit`."""

from lastfive.cli import main

main()
