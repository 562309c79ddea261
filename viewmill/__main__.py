"""CLI entry point. Run `python -m viewmill --help`, or pass this file to spark-submit."""

from viewmill.cli import main

if __name__ == "__main__":
    main()
