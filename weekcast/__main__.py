"""Entry point for ``python -m weekcast`` and ``spark-submit``."""

from weekcast.cli import main

if __name__ == "__main__":
    main()
