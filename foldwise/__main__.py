"""CLI entry point for ``python -m foldwise`` and ``spark-submit``."""

from foldwise.cli import main

if __name__ == "__main__":
    main()
