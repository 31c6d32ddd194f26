"""CLI entry point: run ``python -m tierhouse`` or pass this file to ``spark-submit``."""

from tierhouse.cli import main

if __name__ == "__main__":
    main()
