"""Command-line interface: ``python -m findling``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from findling import plans
from findling.defaults import (
    BATCH_SIZE,
    INDEX_NAME,
    PREVIEW_WIDTH,
    SAMPLE_QUESTION,
    TOP_K,
)
from findling.encoders.base import Encoder
from findling.encoders.hashing import HashEncoder
from findling.encoders.sentence import SentenceEncoder
from findling.encoders.vocabulary import WordModelEncoder
from findling.errors import FindlingError
from findling.operators.search import format_matches
from findling.operators.text_search import search_question
from findling.plans.common import JOBS, Job
from findling.plans.indexing import load_staged_files
from findling.plans.weekly import refresh_index
from findling.runtime import build_session
from findling.sources import storage
from findling.sources.index import VectorIndex
from findling.sources.landing import fetch_sources
from findling.sources.workspace import Workspace

RETRY_DELAY_SECONDS = 300


def all_jobs() -> dict[str, Job]:
    """Discover and return all jobs in :mod:`findling.plans`, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except FindlingError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="findling", description="Semantic search over tables of text, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    workspace = argparse.ArgumentParser(add_help=False)
    workspace.add_argument(
        "--work-dir", required=True, help="the shared folder that holds the indexes"
    )
    index = argparse.ArgumentParser(add_help=False, parents=[workspace])
    index.add_argument("--index", default=INDEX_NAME)
    encoder = argparse.ArgumentParser(add_help=False)
    model = encoder.add_mutually_exclusive_group()
    model.add_argument(
        "--sentence-model",
        metavar="FOLDER",
        help="an ONNX sentence model; the default is word hashing",
    )
    model.add_argument(
        "--word-model", metavar="TABLE", help="a Parquet table of token and embedding"
    )
    matches = argparse.ArgumentParser(add_help=False)
    matches.add_argument("--top-k", type=int, default=TOP_K)
    matches.add_argument("--preview-width", type=int, default=PREVIEW_WIDTH)

    refresh = add_command("refresh", _refresh, index, encoder, matches)
    refresh.add_argument(
        "urls", help="a text file, or a folder of them, with one source URL per line"
    )
    refresh.add_argument(
        "--run-name", help="give the same name again to continue a run that failed"
    )
    refresh.add_argument(
        "--skip-failed",
        action="store_true",
        help="go on without sources that cannot be downloaded",
    )
    refresh.add_argument(
        "--allow-files",
        action="store_true",
        help="also accept file: URLs, read on the executors",
    )
    refresh.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="texts per call of the encoder",
    )
    refresh.add_argument(
        "--min-records",
        type=int,
        default=1,
        help="keep the old index if fewer articles arrive",
    )
    refresh.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    refresh.add_argument(
        "--question", default=SAMPLE_QUESTION, help="what to ask the new index"
    )

    load = add_command("load", _load, index, encoder)
    load.add_argument(
        "paths",
        nargs="+",
        help="CSV files with the columns id and metadata, or folders of them",
    )
    load.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    add_command("search", _search, index, encoder, matches).add_argument("question")
    add_command("indexes", _describe_indexes, workspace)
    add_command("versions", _list_versions, index).add_argument(
        "--last", type=int, default=20, metavar="N"
    )
    add_command("roll-back", _roll_back, index).add_argument("version", type=int)
    add_command("compact", _compact, index).add_argument(
        "--keep-versions", type=int, default=2, metavar="N"
    )
    add_command("jobs", _list_jobs)

    run = add_command("run", _run, encoder)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "options", nargs="*", metavar="name=value", help="keyword arguments of the job"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it a few rows are shown",
    )
    return parser


def _refresh(arguments: argparse.Namespace) -> None:
    """Download CSV sources and replace an index."""
    spark = build_session()
    urls = (
        spark.read.text(arguments.urls)
        .selectExpr("trim(value) AS url")
        .filter("url != ''")
    )
    refresh_index(
        Workspace(spark, arguments.work_dir),
        lambda folder: fetch_sources(
            urls,
            folder,
            strict=not arguments.skip_failed,
            allow_files=arguments.allow_files,
        ),
        _build_encoder(spark, arguments),
        index_name=arguments.index,
        run_name=arguments.run_name,
        min_records=arguments.min_records,
        batch_size=arguments.batch_size,
        retry_delay_seconds=arguments.retry_delay,
    )
    _search(arguments)


def _load(arguments: argparse.Namespace) -> None:
    """Embed the rows of staged CSV files and upsert them into an index."""
    spark = build_session()
    workspace = Workspace(spark, arguments.work_dir)
    encoder = _build_encoder(spark, arguments)
    n_sent = load_staged_files(
        workspace, arguments.paths, encoder, arguments.index, arguments.batch_size
    )
    print(f"sent {n_sent} rows to {arguments.index}")


def _search(arguments: argparse.Namespace) -> None:
    """Run a search query against a stored index."""
    index = _open_index(arguments)
    encoder = _build_encoder(index.spark, arguments)
    matches = search_question(
        index.read_for(encoder), arguments.question, encoder, arguments.top_k
    )
    for _, line in sorted(
        format_matches(matches, arguments.preview_width)
        .select("rank", "line")
        .collect()
    ):
        print(line)


def _describe_indexes(arguments: argparse.Namespace) -> None:
    """Describe the stored indexes."""
    store = Workspace(build_session(), arguments.work_dir).indexes
    for name in store.names():
        version, spec, n_records = store.open(name).describe()
        print(
            f"{name}: version {version}, {n_records} records, dimension {spec.dimension}, encoder {spec.encoder}"
        )


def _list_versions(arguments: argparse.Namespace) -> None:
    """List recent versions of an index with their publish time and operation."""
    for snapshot in _open_index(arguments).table.history(arguments.last):
        print(
            f"{snapshot.published_at} version {snapshot.version}: {snapshot.operation}"
        )


def _roll_back(arguments: argparse.Namespace) -> None:
    """Roll back an index to an earlier version."""
    _open_index(arguments).roll_back(arguments.version)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact an index and print the directories that its retained versions no longer reference."""
    table = _open_index(arguments).table
    table.compact()
    for folder in table.retired_folders(arguments.keep_versions):
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    job = JOBS[arguments.job]
    options = dict(_parse_option(job, option) for option in arguments.options)
    spark = build_session()
    if arguments.sentence_model or arguments.word_model:
        if "encoder" not in inspect.signature(job).parameters:
            raise FindlingError(f"{job.__name__} takes no encoder")
        options["encoder"] = _build_encoder(spark, arguments)
    result = job(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _parse_option(job: Job, option: str) -> tuple[str, object]:
    """Parse a ``name=value`` option, decoding the value as JSON if its default is numeric or boolean."""
    name, _, value = option.partition("=")
    defaults = {
        parameter.name: parameter.default
        for parameter in inspect.signature(job).parameters.values()
        if isinstance(parameter.default, int | float | str | None)
    }
    if name not in defaults:
        raise FindlingError(
            f"{job.__name__} has no option {name!r}; it takes {sorted(defaults)}"
        )
    return name, json.loads(value) if isinstance(defaults[name], int | float) else value


def _open_index(arguments: argparse.Namespace) -> VectorIndex:
    return Workspace(build_session(), arguments.work_dir).indexes.open(arguments.index)


def _build_encoder(spark: SparkSession, arguments: argparse.Namespace) -> Encoder:
    if arguments.sentence_model:
        return SentenceEncoder(storage.qualify_path(spark, arguments.sentence_model))
    if arguments.word_model:
        return WordModelEncoder.from_path(spark, arguments.word_model)
    return HashEncoder()
