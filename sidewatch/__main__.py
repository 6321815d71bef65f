"""Entry point for ``python -m sidewatch`` and for ``spark-submit``."""

from sidewatch.cli import main

if __name__ == "__main__":
    main()
