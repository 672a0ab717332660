"""CLI entry point for ``python -m hemline`` and ``spark-submit``."""

from hemline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
