"""CLI entry point for ``python -m parcelreach`` and ``spark-submit``."""

from parcelreach.cli import main

if __name__ == "__main__":
    main()
