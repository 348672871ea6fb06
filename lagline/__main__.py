"""Entry point for `python -m lagline` and for spark-submit."""

from lagline.cli import main

if __name__ == "__main__":
    main()
