"""Entry point for ``python -m realmscope`` and ``spark-submit``."""

from realmscope.cli import main

if __name__ == "__main__":
    main()
