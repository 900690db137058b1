"""Command-line entry point: `python -m strandloom.llm <job> <folder>`."""

from argparse import ArgumentParser

from strandloom import cli
from strandloom.llm import queries

if __name__ == "__main__":
    cli.run(
        ArgumentParser(prog="strandloom.llm", description="Text corpora on Spark."),
        cli.discover_jobs(queries),
    )
