"""CLI entry point for ``python -m filmstar`` and ``spark-submit``."""

from filmstar.cli import main

if __name__ == "__main__":
    main()
