"""CLI entry point for ``python -m sessionlens`` and ``spark-submit``."""

from sessionlens.cli import main

if __name__ == "__main__":
    main()
