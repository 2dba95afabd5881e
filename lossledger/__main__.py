"""Entry point for ``python -m lossledger`` and ``spark-submit``."""

from lossledger.cli import main

if __name__ == "__main__":
    main()
