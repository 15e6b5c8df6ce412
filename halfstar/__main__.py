"""Entry point for ``python -m halfstar`` and ``spark-submit``."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
