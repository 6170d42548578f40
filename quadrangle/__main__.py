"""CLI entry point for ``python -m quadrangle`` and ``spark-submit``."""

from quadrangle.cli import main

if __name__ == "__main__":
    main()
