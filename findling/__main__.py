"""Entry point for ``python -m findling`` and ``spark-submit``."""

from findling.cli import main

if __name__ == "__main__":
    main()
