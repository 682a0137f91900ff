"""Entry point for `python -m crewlens` and `spark-submit`."""

from crewlens.cli import main

if __name__ == "__main__":
    main()
