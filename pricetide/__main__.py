"""Entry point for `python -m pricetide` and spark-submit."""

from pricetide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
