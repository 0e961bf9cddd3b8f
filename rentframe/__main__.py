"""CLI entry point for ``python -m rentframe`` and ``spark-submit``."""

from rentframe.cli import main

if __name__ == "__main__":
    main()
