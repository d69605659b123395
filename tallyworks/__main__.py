"""Entry point for ``python -m tallyworks COMMAND DATA_DIR`` and for ``spark-submit``."""

from tallyworks.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
