"""CLI entry point. Run with `python -m comeback`, or pass this file to `spark-submit`."""

from comeback.cli import main

if __name__ == "__main__":
    main()
