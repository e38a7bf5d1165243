"""Command-line interface for running the full pipeline, a single job, or a streaming monitor."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from readloom import plans
from readloom.plans.invocation import process_manifest_runs
from readloom.plans.summary import read_summary
from readloom.sinks.outputs import Outputs
from readloom.sources.files import watch_text_files
from readloom.sources.manifest import SAMPLE_FIELD
from readloom.streaming import operations, records, sequencing

MONITORS = {
    "metrics_summary": records.METRICS_SUMMARY,
    "daily_completions": records.DAILY_COMPLETIONS,
    "mapping_rates": sequencing.MAPPING_RATES,
    "read_quality": sequencing.READ_QUALITY,
    "pair_mates": sequencing.PAIRED_MATES,
    "run_progress": operations.RUN_PROGRESS,
    "failure_bursts": operations.FAILURE_BURSTS,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``readloom.plans`` that are called as ``job(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, "readloom.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("readloom")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _run_pipeline(**arguments) -> None:
    spark = _get_spark_session()
    outcomes = process_manifest_runs(spark, **arguments)
    outcomes.groupBy("status", "source").count().orderBy("status", "source").show()
    if arguments["compile_summary"]:
        read_summary(Outputs(spark, arguments["out"])).show(truncate=False)


def _run_job(name: str, data_dir: str, save: str | None, **options) -> None:
    job = discover_jobs()[name]
    job_params = inspect.signature(job).parameters
    if options["runs"] and "runs" not in job_params:
        sys.exit(f"readloom: {name} cannot be limited to runs")
    result = job(
        _get_spark_session(),
        data_dir,
        **{option: value for option, value in options.items() if option in job_params},
    )
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def _run_monitor(
    name: str, landing: str, out: str, json_files: bool, **options
) -> None:
    monitor = MONITORS[name]
    read_stream = watch_text_files if json_files else monitor.watch
    monitor.start(
        read_stream(_get_spark_session(), landing), out, **options
    ).awaitTermination()


def _list_jobs() -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="take every manifest run to a published metrics record"
    )
    run_parser.add_argument("data_dir", help="the site's data folder")
    run_parser.add_argument(
        "--out", required=True, help="the output root; use the same one again to resume"
    )
    run_parser.add_argument(
        "--manifest",
        dest="manifest_path",
        help="the run table, if not the data folder's own",
    )
    run_parser.add_argument(
        "--genome", dest="genome_path", help="a plain or gzipped FASTA file"
    )
    run_parser.add_argument(
        "--sample-field",
        type=int,
        default=SAMPLE_FIELD,
        help="the sample's field, counted from 0",
    )
    run_parser.add_argument(
        "--max-samples", type=int, default=0, help="take only the first manifest rows"
    )
    run_parser.add_argument(
        "--no-qc",
        dest="run_qc",
        action="store_false",
        help="neither run nor tally quality checks",
    )
    run_parser.add_argument(
        "--no-summary",
        dest="compile_summary",
        action="store_false",
        help="leave the summary as it is",
    )
    run_parser.add_argument(
        "--keep-reads",
        action="store_true",
        help="keep the reads of split spots as FASTQ",
    )
    run_parser.set_defaults(command=_run_pipeline)

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the list command"
    )
    job_parser.add_argument("data_dir", help="the site's data folder")
    job_parser.add_argument(
        "--out",
        help="the output root, to read what earlier jobs stored and to store more",
    )
    job_parser.add_argument(
        "--run",
        dest="runs",
        action="append",
        help="read only this run's alignments; may be repeated",
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    job_parser.set_defaults(command=_run_job)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a result current while Parquet files land in a folder"
    )
    follow_parser.add_argument("name", choices=MONITORS)
    follow_parser.add_argument("landing", help="the folder to watch")
    follow_parser.add_argument(
        "out", help="the folder for the monitor's table and checkpoint"
    )
    follow_parser.add_argument(
        "--every", help="an interval such as '1 minute'; by default catch up and stop"
    )
    follow_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; by default as for shuffles",
    )
    follow_parser.add_argument(
        "--json-files",
        action="store_true",
        help="for monitors of records: watch RUN.json files",
    )
    follow_parser.set_defaults(command=_run_monitor)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Failed sequencing runs are logged but do not fail the command."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("readloom").setLevel(logging.INFO)
    try:
        arguments.pop("command")(**arguments)
    except FileNotFoundError as exc:
        print(f"readloom: missing input: {exc}", file=sys.stderr)
        return 1
    return 0
