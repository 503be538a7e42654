"""CLI entry point for ``python -m payout_directory`` and ``spark-submit``."""

from payout_directory.cli import main

if __name__ == "__main__":
    main()
