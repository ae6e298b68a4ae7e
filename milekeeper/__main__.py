"""CLI entry point for `python -m milekeeper` and `spark-submit`."""

from milekeeper.cli import main

if __name__ == "__main__":
    main()
