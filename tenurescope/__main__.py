"""CLI entry point for `python -m tenurescope` and spark-submit."""

from tenurescope.cli import main

if __name__ == "__main__":
    main()
