"""Entry point for ``python -m lauter`` and ``spark-submit``."""

from lauter.cli import main

if __name__ == "__main__":
    main()
