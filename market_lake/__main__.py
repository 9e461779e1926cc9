"""CLI entry point for both ``python -m market_lake`` and ``spark-submit``."""

from market_lake.cli import main

if __name__ == "__main__":
    main()
