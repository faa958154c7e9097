"""Entry point for ``python -m echolake`` and ``spark-submit``."""

from echolake.cli import main

if __name__ == "__main__":
    main()
