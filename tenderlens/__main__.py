"""CLI entry point for ``python -m tenderlens`` and ``spark-submit``."""

from tenderlens.cli import main

if __name__ == "__main__":
    main()
