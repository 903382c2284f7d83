"""Entry point for ``python -m nightledger`` and ``spark-submit``."""

from nightledger.cli import main

if __name__ == "__main__":
    main()
