"""Run a job or a named query from the command line."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hemline import queries
from hemline.errors import HemlineError
from hemline.operators.boosting import PATIENCE, SWEPT_PATIENCES
from hemline.operators.kprototypes import SPREAD, START_METHODS
from hemline.plans import (
    clustering,
    exchange,
    full_run,
    preparation,
    rankers,
    scoring,
    serving,
    styles,
    texts,
    upkeep,
)
from hemline.plans.report import JobResult
from hemline.settings import SEED, build_session
from hemline.sources import files
from hemline.sources.schemas import ARTICLES
from hemline.sources.sinks import write_and_materialize
from hemline.sources.tables import Tables


@dataclass(frozen=True)
class _Call:
    """Input tables and parsed CLI options for a job."""

    tables: Tables
    options: argparse.Namespace

    @property
    def seed(self) -> int:
        return self.options.seed

    @property
    def model(self) -> str:
        return self.options.model or self.path("ranker")

    @property
    def encoder(self) -> str:
        return self.options.model or self.path("encoder")

    @property
    def draws(self) -> dict:
        """Keyword arguments for cluster initialization: the seed and the initialization method."""
        return {"seed": self.seed, "starts": self.options.starts}

    @property
    def patiences(self) -> list[int]:
        """Early-stopping patience values to sweep, up to and including the configured one."""
        max_patience = self.options.patience or PATIENCE
        return [
            *(patience for patience in SWEPT_PATIENCES if patience < max_patience),
            max_patience,
        ]

    def path(self, name: str) -> str:
        return files.join(self.options.output, name)

    def outputs(self, *names: str) -> list[str]:
        """Return the output path of each table for the configured file format."""
        return [
            self.path(f"{name}.csv" if self.options.format == "csv" else name)
            for name in names
        ]


_JOBS: dict[str, Callable[[_Call], JobResult]] = {
    "load-review-exports": lambda ctx: exchange.load_review_exports(
        ctx.tables, *ctx.outputs("loaded_reviews", "refused_files")
    ),
    "label-catalog": lambda ctx: texts.label_catalog(
        ctx.tables,
        ctx.tables.path(ARTICLES),
        ctx.path("catalog_labels.csv"),
        ctx.path("occasion_counts.csv"),
    ),
    "find-phrases": lambda ctx: texts.find_review_phrases(ctx.tables),
    "fill-ratings": lambda ctx: texts.fill_missing_ratings(
        ctx.tables, *ctx.outputs("filled_reviews"), ctx.options.sentiment
    ),
    "clean-reviews": lambda ctx: preparation.write_clean_reviews(
        ctx.tables, *ctx.outputs("clean_train", "clean_test")
    ),
    "prepare-train": lambda ctx: preparation.prepare_train_set(
        ctx.tables,
        *ctx.outputs("train_set"),
        ctx.path("size_scale.json"),
        seed=ctx.seed,
    ),
    "prepare-test": lambda ctx: preparation.prepare_test_set(
        ctx.tables,
        *ctx.outputs("test_set"),
        preparation.load_size_scale(ctx.tables.spark, ctx.path("size_scale.json")),
        seed=ctx.seed,
    ),
    "prepare-both": lambda ctx: preparation.prepare_review_files(
        ctx.tables,
        *ctx.outputs("train_set", "test_set"),
        ctx.path("size_scale.json"),
        ctx.seed,
    ),
    "cluster-labelled-band": lambda ctx: clustering.cluster_with_categorical_band(
        ctx.tables,
        *ctx.outputs("clustered_train", "clustered_test", "mean_ratings"),
        **ctx.draws,
    ),
    "cluster-numeric-band": lambda ctx: clustering.cluster_with_numeric_band(
        ctx.tables, *ctx.outputs("clustered_train", "clustered_test"), **ctx.draws
    ),
    "learn-encoder": lambda ctx: styles.train_style_encoder(
        ctx.tables, ctx.encoder, ctx.path("product_vectors")
    ),
    "encode-dresses": lambda ctx: styles.encode_dresses(
        ctx.tables, ctx.encoder, ctx.path("product_vectors")
    ),
    "encode-new-season": lambda ctx: styles.encode_new_season(
        ctx.tables, ctx.encoder, ctx.path("new_vectors")
    ),
    "compare-encoders": lambda ctx: styles.compare_encoders(ctx.tables, ctx.encoder),
    "build-scores": lambda ctx: scoring.build_smoothed_scores(
        ctx.tables, *ctx.outputs("smoothed_scores")
    ),
    "export-matrix": lambda ctx: exchange.export_rating_matrix(
        ctx.tables, ctx.path("rating_matrix")
    ),
    "evaluate-means": lambda ctx: scoring.evaluate_mean_model(ctx.tables, ctx.seed),
    "evaluate-hybrid": lambda ctx: scoring.evaluate_dress_hybrid(ctx.tables),
    "rank-basic": lambda ctx: rankers.rank_with_basic_model(
        ctx.tables, ctx.seed, ctx.options.patience
    ),
    "compare-rankers": lambda ctx: rankers.compare_boosted_with_hybrid(
        ctx.tables, ctx.seed, ctx.options.patience
    ),
    "rank-by-demand": lambda ctx: rankers.rank_by_demand(
        ctx.tables, *ctx.outputs("demand_lists"), ctx.seed, ctx.model
    ),
    "train-demand": lambda ctx: rankers.train_demand_model(
        ctx.tables, ctx.model, ctx.seed
    ),
    "apply-demand": lambda ctx: rankers.recommend_by_stored_demand(
        ctx.tables, ctx.model, *ctx.outputs("demand_lists")
    ),
    "store-features": lambda ctx: rankers.store_features(
        ctx.tables, ctx.path("feature_store")
    ),
    "trace-curves": lambda ctx: rankers.trace_validation_curves(
        ctx.tables,
        ctx.model,
        ctx.seed,
        ctx.options.patience or PATIENCE,
        ctx.options.features,
    ),
    "sweep-patience": lambda ctx: rankers.sweep_patience(
        ctx.tables, ctx.seed, ctx.patiences
    ),
    "train-ranker": lambda ctx: rankers.evaluate_out_of_fold_ranker(
        ctx.tables, ctx.model, ctx.seed, ctx.options.patience
    ),
    "apply-ranker": lambda ctx: rankers.score_with_stored_ranker(
        ctx.tables, ctx.model, *ctx.outputs("recommendations")
    ),
    "serve-requests": lambda ctx: serving.serve_requests(
        ctx.tables, ctx.options.run or ctx.options.output, ctx.path("answers")
    ),
    "clean-new-reviews": lambda ctx: upkeep.clean_new_reviews(
        ctx.tables, ctx.path("clean_reviews")
    ),
    "assign-new-shoppers": lambda ctx: upkeep.assign_new_shoppers(
        ctx.tables, ctx.path("shopper_clusters")
    ),
    "update-scores": lambda ctx: upkeep.update_scores(
        ctx.tables, ctx.path("live_scores")
    ),
    "update-catalog": lambda ctx: upkeep.update_catalog(
        ctx.tables, ctx.path("live_catalog")
    ),
    "update-hit-rates": lambda ctx: upkeep.update_hit_rates(
        ctx.tables, ctx.path("daily_hit_rates")
    ),
    "archive-rentals": lambda ctx: upkeep.archive_rentals(
        ctx.tables, ctx.path("rental_archive")
    ),
    "merge-months": lambda ctx: upkeep.merge_months(
        ctx.tables,
        ctx.path("monthly_means"),
        ctx.options.last_month,
        ctx.options.archive,
    ),
    "recommend-recent": lambda ctx: upkeep.recommend_from_recent_months(
        ctx.tables,
        *ctx.outputs("recent_lists"),
        ctx.options.archive or ctx.path("rental_archive"),
        ctx.options.months,
        ctx.options.last_month,
    ),
    "audit-months": lambda ctx: upkeep.audit_months(
        ctx.tables, ctx.path("monthly_means")
    ),
    "merge-late": lambda ctx: upkeep.merge_late_rentals(
        ctx.tables, ctx.path("monthly_means"), ctx.options.late
    ),
    "merge-patches": lambda ctx: upkeep.merge_patches(
        ctx.tables, ctx.path("patched_ratings")
    ),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`hemline.queries`, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"'{text}' does not have the form NAME=VALUE")
    return name, value


def _count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is less than 1")
    return int(text)


def _month(text: str) -> str:
    return f"{datetime.date.fromisoformat(f'{text}-01'):%Y-%m}"


def _importable(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _assignment, "action": "append", "default": []}
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="folder with the input tables"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder to write the outputs into",
    )
    output_parser.add_argument(
        "--encoding",
        metavar="TABLE=CHARSET",
        help="character set of a CSV table",
        **key_value_kwargs,
    )
    output_parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="seed of all random choices (default %(default)s)",
    )
    output_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of the output tables",
    )
    output_parser.add_argument(
        "--sentiment",
        type=_importable,
        metavar="MODULE:NAME",
        help="a sentiment model of your own",
    )

    parser = argparse.ArgumentParser(prog="hemline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run = subparsers.add_parser(
        "run",
        parents=[input_parser, output_parser],
        help="from raw reviews to recommendations, resumably",
    )
    run.add_argument(
        "--sentiment-version",
        metavar="TEXT",
        help="lets a resumed run reuse that model's ratings",
    )
    run.add_argument(
        "--learn-styles",
        action="store_true",
        help="learn the product vectors from the catalog",
    )
    job = subparsers.add_parser(
        "job", parents=[input_parser, output_parser], help="run one job"
    )
    job.add_argument("name", choices=_JOBS, metavar="NAME", help="one of: %(choices)s")
    job.add_argument(
        "--table",
        metavar="TABLE=PATH",
        help="take a table from elsewhere",
        **key_value_kwargs,
    )
    job.add_argument(
        "--keep-empty",
        action="store_true",
        help="read quoted empty CSV fields as empty text, not null",
    )
    job.add_argument(
        "--model",
        metavar="FOLDER",
        help="the stored ranker or encoder (default: in the output folder)",
    )
    job.add_argument(
        "--patience",
        type=_count,
        metavar="TREES",
        help="boost until so many trees bring no gain",
    )
    job.add_argument(
        "--features",
        metavar="FOLDER",
        help="the output of store-features, for trace-curves",
    )
    job.add_argument(
        "--starts",
        choices=START_METHODS,
        default=SPREAD,
        help="how a clustering draws its starts",
    )
    job.add_argument(
        "--run",
        metavar="FOLDER",
        help="a finished run, for serve-requests (default: the output folder)",
    )
    job.add_argument(
        "--archive",
        metavar="FOLDER",
        help="archived rentals, for merge-months and recommend-recent",
    )
    job.add_argument(
        "--last-month",
        type=_month,
        metavar="YYYY-MM",
        help="the last complete month, for the same jobs",
    )
    job.add_argument(
        "--months",
        type=_count,
        default=upkeep.RECENT_MONTHS,
        help="how many recommend-recent reads",
    )
    job.add_argument(
        "--late",
        metavar="PATH",
        help="rentals that came after their months' merge, for merge-late",
    )
    serve = subparsers.add_parser(
        "serve", help="recommend to one shopper from a finished run"
    )
    serve.add_argument(
        "--run", required=True, metavar="FOLDER", help="the output folder of that run"
    )
    serve.add_argument("--occasion", required=True)
    serve.add_argument("--height", required=True, help="such as '5ft 6in'")
    serve.add_argument("--size", required=True, help="the garment size, such as 10")
    serve.add_argument("--bra-size", type=float, help="the band, such as 34")
    serve.add_argument("--cup-size")
    query = subparsers.add_parser(
        "query", parents=[input_parser], help="run one named query"
    )
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write the result, as CSV if the path ends in .csv",
    )
    return parser


def _execute(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.command == "query":
        result_df = named_queries()[options.name](spark, options.input)
        return (
            write_and_materialize(result_df, options.output)
            if options.output
            else result_df
        )
    if options.command == "serve":
        shopper_args = (
            options.occasion,
            options.height,
            options.size,
            options.bra_size,
            options.cup_size,
        )
        return serving.serve_shopper(spark, options.run, *shopper_args).rows
    if options.command == "run":
        model_kwargs = {
            name: getattr(options, name)
            for name in ("sentiment", "sentiment_version", "learn_styles")
        }
        folders = (options.input, options.output)
        csv = options.format == "csv"
        return full_run.run(
            spark,
            *folders,
            options.seed,
            dict(options.encoding),
            csv=csv,
            **model_kwargs,
        ).rows
    tables = Tables(
        spark,
        options.input,
        dict(options.encoding),
        options.keep_empty,
        **dict(options.table),
    )
    return _JOBS[options.name](_Call(tables, options)).rows


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command, log its report to stderr and show the first rows of the result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "job" and options.name == "merge-late" and not options.late:
        parser.error("merge-late needs --late")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hemline").setLevel(logging.INFO)
    try:
        _execute(SparkSession.getActiveSession() or build_session(), options).show(
            truncate=40
        )
    except HemlineError as error:
        print(f"hemline: {error}", file=sys.stderr)
        return 1
    return 0
