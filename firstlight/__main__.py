"""The entry point for ``python -m firstlight`` and for ``spark-submit``."""

from firstlight.cli import main

if __name__ == "__main__":
    main()
