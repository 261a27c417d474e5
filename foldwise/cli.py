"""CLI with one subcommand per job, ``import`` for raw files and ``scan`` for very large files."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise import plans, streaming
from foldwise.plans.credit import prepare as credit
from foldwise.plans.fonts.sheets import SHEET_FOLDER, unpack_collection
from foldwise.plans.heart import prepare as heart
from foldwise.sources import folders
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS

_JOB_ARGUMENTS = ["spark", "data_dir"]

# Options of any other type, such as settings, are parsed as JSON.
_OPTION_TYPES = {"int": int, "str": str}

# Maps each kind of raw file to (target input table, reader function, *reader arguments).
_IMPORTERS = {
    "heart-csv": ("csv_exports", folders.csv_exports_in, "heart"),
    "credit-csv": ("csv_exports", folders.csv_exports_in, "credit"),
    "patients": (
        "patients",
        folders.records_in,
        SCHEMAS["patients"],
        heart.CSV_HEADERS,
    ),
    "accounts": (
        "credit_accounts",
        folders.records_in,
        SCHEMAS["credit_accounts"],
        credit.CSV_HEADERS,
    ),
    "font-archives": ("font_archives", folders.font_archives_in),
    "font-sheets": ("font_files", folders.font_files_in, SHEET_FOLDER),
    "font-collection": ("font_files", folders.font_files_of),
}

# Maps each kind of single large file to the function that loads it into an output folder.
_FILE_LOADERS = {
    "heart-csv": heart.load_patient_file,
    "credit-csv": credit.load_account_file,
    "font-collection": unpack_collection,
}


def _is_job(func: Callable, module_name: str) -> bool:
    signature = inspect.signature(func)
    return (
        func.__module__ == module_name
        and not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == _JOB_ARGUMENTS
        and signature.return_annotation == "DataFrame"
    )


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {name: job for name, job in functions if _is_job(job, module.name)}
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "foldwise", description="Supervised-learning jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    import_cmd = commands.add_parser(
        "import", help="Add a folder of raw files to an input table."
    )
    import_cmd.add_argument("kind", choices=_IMPORTERS)
    import_cmd.add_argument(
        "source", help="the folder of raw files, or a collection's ZIP file"
    )
    import_cmd.add_argument("data_dir", help="the folder of input tables")
    import_cmd.set_defaults(command=_import_files)

    scan_cmd = commands.add_parser(
        "scan", help="Load and verify one CSV or ZIP file of any size."
    )
    scan_cmd.add_argument("kind", choices=_FILE_LOADERS)
    scan_cmd.add_argument("file", help="the file, on storage that all executors share")
    scan_cmd.add_argument(
        "output_dir", help="the folder for its rows, its rejects and the report"
    )
    scan_cmd.set_defaults(command=_scan_file)

    for name, job in find_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_cmd = commands.add_parser(name, help=summary, description=job.__doc__)
        job_cmd.add_argument("data_dir", help="the folder of input tables")
        job_cmd.add_argument(
            "output_dir", help="the folder for the result and all other outputs"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name not in (*_JOB_ARGUMENTS, "output_dir"):
                job_cmd.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_OPTION_TYPES.get(
                        param.annotation.removesuffix(" | None"), json.loads
                    ),
                    default=param.default,
                    help="default: %(default)s",
                )
        job_cmd.set_defaults(command=_run_job, job=job)
    return parser


def _import_files(spark: SparkSession, kind: str, source: str, data_dir: str) -> None:
    table, reader, *reader_args = _IMPORTERS[kind]
    folders.append_new_rows(
        reader(spark, source, *reader_args), f"{data_dir}/{table}.parquet"
    )


def _scan_file(spark: SparkSession, kind: str, file: str, output_dir: str) -> None:
    outputs = OutputFolder(spark, output_dir)
    outputs.write("results/scan", _FILE_LOADERS[kind](file, outputs)).show()


def _run_job(
    spark: SparkSession, job: Callable, data_dir: str, output_dir: str, **options
) -> None:
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, data_dir, **options)
    OutputFolder(spark, output_dir).write(f"results/{job.__name__}", result).show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by ``spark-submit``, or in a local session."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    # The default JVM heap is too small for images. This applies only when Python launches the JVM.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "8g")
    spark = SparkSession.builder.appName("foldwise").getOrCreate()
    options.pop("command")(spark, **options)
