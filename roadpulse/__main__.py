"""Entry point for ``python -m roadpulse`` and for ``spark-submit``."""

from roadpulse.cli import main

if __name__ == "__main__":
    main()
