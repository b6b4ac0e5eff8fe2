"""Entry point for ``python -m placeknit`` and ``spark-submit``."""

from placeknit.cli import main

if __name__ == "__main__":
    main()
