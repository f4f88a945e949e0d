"""CLI entry point: run ``python -m starforge``, or pass this file to ``spark-submit``."""

from starforge.cli import main

if __name__ == "__main__":
    main()
