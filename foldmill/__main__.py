"""Entry point for `python -m foldmill` and spark-submit."""

from foldmill.cli import main

if __name__ == "__main__":
    main()
