"""Entry point for ``python -m tablecast`` and ``spark-submit``."""

from tablecast.cli import main

if __name__ == "__main__":
    main()
