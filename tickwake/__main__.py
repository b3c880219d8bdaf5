"""Entry point for ``python -m tickwake`` and ``spark-submit``."""

from tickwake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
