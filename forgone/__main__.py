"""Entry point for ``python -m forgone`` and ``spark-submit``."""

from forgone.cli import main

if __name__ == "__main__":
    main()
