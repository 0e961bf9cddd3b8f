"""Command-line interface with one subcommand per job and one option per job parameter.

DataFrame parameters take a table name. The commands work with any scheduler, and each is safe
to rerun.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentframe import queries
from rentframe.plans import (
    ablation,
    backtest,
    comparison,
    enrichment,
    explanations,
    exports,
    forest_study,
    incremental,
    knn_study,
    linear_study,
    premiums,
    property_study,
    refresh,
    scoring,
    warehouse,
)
from rentframe.session import build_session
from rentframe.sources import landing, versions
from rentframe.streaming import jobs


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``rentframe.queries`` functions that take ``data_dir``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                query.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(query).parameters
            ):
                queries_by_name[name] = query
    return queries_by_name


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables; see 'list' for query names."""
    queries_by_name = available_queries()
    if name not in queries_by_name:
        raise SystemExit(f"there is no query {name!r}; 'rentframe list' names them")
    return queries_by_name[name](spark, data_dir)


JOBS = {
    "query": run_query,
    "land-responses": landing.land_response_files,
    "profile-feeds": refresh.profile_feeds,
    "refresh-leases": refresh.refresh_rental_contracts,
    "refresh-quartiles": refresh.refresh_median_rentals,
    "load-strictly": refresh.load_leases_strictly,
    "list-versions": versions.list_versions,
    "expire-versions": versions.expire_versions,
    "expire-merged": versions.expire_merged,
    "merge-leases": incremental.merge_lease_batch,
    "upsert-quartiles": incremental.upsert_quartile_batch,
    "export-merged": exports.export_merged_leases,
    "export-report": exports.build_reporting_table,
    "export-stops": exports.export_bus_stops,
    "transform-csv": exports.transform_merged_csv,
    "count-buffer-stops": enrichment.count_stops_in_buffers,
    "build-model-tables": enrichment.build_model_tables,
    "publish-warehouse": warehouse.publish_warehouse,
    "linear-effects": linear_study.linear_effects,
    "linear-study": linear_study.linear_rent_study,
    "reporting-study": linear_study.reporting_linear_study,
    "knn-study": knn_study.knn_rent_study,
    "forest-study": forest_study.forest_rent_study,
    "compare-models": comparison.compare_rent_models,
    "refit-ranked": comparison.refit_on_ranked_features,
    "tuned-residuals": comparison.tuned_model_residuals,
    "ablate-features": ablation.feature_ablation_study,
    "backtest": backtest.backtest_rent_model,
    "rent-premiums": premiums.rent_premiums,
    "price-level-study": property_study.price_level_study,
    "explain-models": explanations.explain_rent_models,
    "explain-saved": explanations.explain_saved_model,
    "train": scoring.train_models,
    "score": scoring.score_tables,
    "stream-ingest": jobs.ingest_leases,
    "stream-totals": jobs.track_lease_totals,
    "stream-enrich": jobs.enrich_leases,
    "stream-districts": jobs.track_district_rents,
    "stream-stops": jobs.track_first_stops,
    "stream-score": jobs.score_rents,
}

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat, DataFrame: str}


def _iter_parameters(job: Callable) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield a job's parameters with their types, unwrapping ``int | None`` to ``int``."""
    hints = typing.get_type_hints(job)
    for parameter in inspect.signature(job).parameters.values():
        hint = hints[parameter.name]
        yield parameter, (
            typing.get_args(hint)[0] if isinstance(hint, UnionType) else hint
        )


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter, hint in _iter_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if is_dataclass(hint):
            _add_options(parser, hint)
        elif hint is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif typing.get_origin(hint) is Sequence:
            [item_type], help_text = typing.get_args(hint), f"default {list(default)}"
            parser.add_argument(
                flag, nargs="+", type=item_type, default=default, help=help_text
            )
        elif typing.get_origin(hint) is Mapping:
            parser.add_argument(
                flag, nargs="+", default=argparse.SUPPRESS, metavar="NAME=VALUE"
            )
        elif hint in _PARSERS and default is parameter.empty:
            metavar = "TABLE" if hint is DataFrame else None
            parser.add_argument(
                flag, type=_PARSERS[hint], required=True, metavar=metavar
            )
        elif hint in _PARSERS:
            parser.add_argument(
                flag, type=_PARSERS[hint], default=default, help=f"default {default}"
            )


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> object:
    kwargs = {}
    for parameter, hint in _iter_parameters(job):
        if hint is SparkSession:
            kwargs[parameter.name] = spark
        elif is_dataclass(hint):
            kwargs[parameter.name] = _run_job(hint, spark, options)
        elif parameter.name in options:
            value = getattr(options, parameter.name)
            if typing.get_origin(hint) is Mapping:
                pairs, convert = (
                    pair.partition("=") for pair in value
                ), typing.get_args(hint)[1]
                value = {name: convert(text) for name, _, text in pairs}
            kwargs[parameter.name] = spark.table(value) if hint is DataFrame else value
    return job(**kwargs)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser."""
    parser = argparse.ArgumentParser("rentframe", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--view",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="make a Parquet folder known as a table",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    for name, job in JOBS.items():
        _add_options(
            commands.add_parser(
                name, help=_docstring_summary(job), description=job.__doc__
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, and save or preview its result."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentframe").setLevel(logging.INFO)
    spark = build_session(options.master)
    for name, path in options.view:
        spark.read.parquet(path).createOrReplaceTempView(name)
    result = _run_job(JOBS[options.command], spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(truncate=40)
