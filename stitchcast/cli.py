"""The command line: ``python -m stitchcast``, or ``spark-submit`` of its ``__main__.py``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stitchcast.operators.factors import build_default_priors
from stitchcast.plans.reports import Reports
from stitchcast.plans.seasonality import DONOR_FILE_SCHEMA, read_donor_file
from stitchcast.plans.service import publish_recommendations
from stitchcast.plans.training import train_models, training_report
from stitchcast.plans.upload_load import load_uploads, upload_report
from stitchcast.queries.index import QUERIES
from stitchcast.session import get_session
from stitchcast.sources.csv_files import write_csv
from stitchcast.sources.store import MissingTableError, Store
from stitchcast.sources.uploads import read_upload_folder


def _parse_value(text: str, kind: type) -> object:
    if get_origin(kind) is tuple:
        return tuple(text.split(","))
    if datetime in (kind, *get_args(kind)):
        return datetime.fromisoformat(text)
    if kind is date:
        return date.fromisoformat(text)
    return int(text) if int in (kind, *get_args(kind)) else text


def _parse_options(function: Callable, assignments: Sequence[str]) -> dict:
    """Read NAME=VALUE pairs as the optional parameters of a function."""
    parameters = inspect.signature(function).parameters.values()
    kinds = {
        each.name: each.annotation
        for each in parameters
        if each.default is not each.empty
    }
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in kinds:
            raise ValueError(f"{function.__name__} takes {sorted(kinds)}, not {name}.")
        options[name] = _parse_value(text, kinds[name])
    return options


def _load_priors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.priors) if args.priors else build_default_priors(spark)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    query = QUERIES[args.name]
    return query(spark, args.data, **_parse_options(query, args.set))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load sales files into a store."""
    store = Store(spark, args.store)
    label = f"load {args.run_id}"
    uploads = read_upload_folder(spark, args.files, args.shop_id)
    options = {
        "label": label,
        "loaded_at": args.as_of,
        "price_is_total": args.price_is_total,
    }
    load_uploads(store, uploads, _load_priors(spark, args), **options)
    print("Rows written:", json.dumps(store.rows_written(label), sort_keys=True))
    return upload_report(store)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on the series in a store and publish the run."""
    store = Store(spark, args.store)
    no_donor = spark.createDataFrame([], DONOR_FILE_SCHEMA)
    train_models(
        store,
        store.read("daily_series"),
        read_donor_file(spark, args.donor) if args.donor else no_donor,
        _load_priors(spark, args),
        run_id=args.run_id,
        as_of=args.as_of,
        features=store.read("daily_features"),
    )
    return training_report(store, args.run_id)


def _advise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Issue advice from the latest forecasts in a store."""
    store = Store(spark, args.store)
    publish_recommendations(store, label=f"advise {args.run_id}")
    return store.read("recommendations")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on a store."""
    report = getattr(Reports(Store(spark, args.store), args.shop_id), args.name)
    return report(**_parse_options(report, args.set))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query a store with SQL that names its tables in braces."""
    return Store(spark, args.store).sql(args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite a table of a store as one part, so that it reads faster."""
    store = Store(spark, args.store)
    store.compact(args.table)
    return store.read(args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stitchcast")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.add_argument("--out", help="write the result to this new folder")
        sub.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        sub.set_defaults(run=run)
        return sub

    query, load, train, advise, report, sql, compact = map(
        command, (_query, _load, _train, _advise, _report, _sql, _compact)
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of input tables")
    load.add_argument("files", help="a file, or a folder with a subfolder per shop id")
    load.add_argument(
        "--shop-id", type=int, help="the shop that all the files belong to"
    )
    load.add_argument(
        "--price-is-total", action="store_true", help="prices are per line"
    )
    train.add_argument(
        "--donor", help="the donor's daily CSV; without it the priors are used"
    )
    report.add_argument(
        "name", choices=[name for name in vars(Reports) if name[0] != "_"]
    )
    report.add_argument("--shop-id", type=int, help="report on this shop only")
    sql.add_argument("statement")
    compact.add_argument("table")
    for sub in (query, report):
        sub.add_argument(
            "--set", action="append", default=[], metavar="PARAMETER=VALUE"
        )
    for sub in (load, train, advise, report, sql, compact):
        sub.add_argument("--store", required=True, help="the folder of the store")
    for sub in (load, train, advise):
        sub.add_argument(
            "--run-id", type=int, required=True, help="a finished id is skipped"
        )
    for sub in (load, train):
        sub.add_argument("--priors", help="a Parquet table of default seasonal factors")
        sub.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write its result to ``--out`` or show its first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        result = args.run(get_session(), args)
    except (MissingTableError, ValueError) as error:
        raise SystemExit(f"stitchcast {args.command}: {error}") from error
    if not args.out:
        result.show(truncate=100)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.parquet(args.out)
