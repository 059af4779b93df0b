"""Entry point for ``python -m ledgerfold`` and ``spark-submit``."""

from ledgerfold.cli import main

if __name__ == "__main__":
    main()
