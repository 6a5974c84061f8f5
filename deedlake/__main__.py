"""CLI entry point for `python -m deedlake` and `spark-submit`."""

from deedlake.cli import main

if __name__ == "__main__":
    main()
