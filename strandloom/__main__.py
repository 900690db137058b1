"""Entry point for `python -m strandloom` and for `spark-submit`."""

from strandloom.cli import main

if __name__ == "__main__":
    main()
