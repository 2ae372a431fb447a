"""Entry point for `python -m wardbook` and spark-submit."""

from wardbook.cli import main

if __name__ == "__main__":
    main()
