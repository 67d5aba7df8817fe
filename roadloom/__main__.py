"""Entry point for ``python -m roadloom`` and ``spark-submit``."""

from roadloom.cli import main

if __name__ == "__main__":
    main()
