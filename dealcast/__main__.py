"""Entry point for `python -m dealcast` and for spark-submit."""

from dealcast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
