"""Command-line interface: `python -m strandloom <job> <folder>`."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from strandloom import layout, queries
from strandloom.plans import project
from strandloom.session import build_session

Job = Callable[..., DataFrame]

_OPTIONS = {
    "project_dir": {"help": "project folder of exports, sheets and read files"},
    "data_dir": {"help": "folder of input tables, each named <table>.parquet"},
    "--output-dir": {
        "help": "where the job keeps its files; name the same folder again to resume"
    },
    "--inbox-dir": {
        "help": "read the text files from this folder instead of the table inbox_files"
    },
    "--reads-dir": {
        "default": layout.READS_DIR,
        "help": "folder of FASTQ files, within the project unless absolute",
    },
    "--results-dir": {
        "default": layout.RESULTS_DIR,
        "help": "folder of results, within the project unless absolute",
    },
    "--bridge": {
        "action": "store_true",
        "help": "join short-read contigs across the repeats that pairs span",
    },
    "--outside-drafts": {
        "action": "store_true",
        "help": "use the drafts that assemblers left in the results",
    },
}


def get_jobs() -> dict[str, Job]:
    """Return all project and table query jobs, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
    return discover_jobs(project, *modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules` that take a `spark` parameter, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the sequencing jobs."""
    run(
        argparse.ArgumentParser(
            prog="strandloom", description="Bacterial sequencing data on Spark."
        ),
        get_jobs(),
        argv,
    )


def run(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job, and write its result to Parquet or show the first rows."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for option, settings in _OPTIONS.items():
            if (
                option.lstrip("-").replace("-", "_")
                in inspect.signature(job).parameters
            ):
                subparser.add_argument(option, **settings)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master",
            help="Spark master; by default what spark-submit names, else local",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    args = vars(parser.parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    settings = dict(setting.split("=", 1) for setting in args.pop("conf"))
    result_df = job(build_session(args.pop("master"), settings), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
