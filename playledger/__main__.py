"""Entry point for ``python -m playledger`` and ``spark-submit``."""

from playledger.cli import main

if __name__ == "__main__":
    main()
