"""CLI entry point for ``python -m creasebook`` and ``spark-submit``."""

from creasebook.cli import main

if __name__ == "__main__":
    main()
