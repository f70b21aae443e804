"""Run the catalogue's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditroll.models.tree_tuning import (
    CP_GRID,
    tune_by_bootstrap,
    tune_by_cross_validation,
)
from creditroll.operators.sampling import SEED
from creditroll.plans import feature_export, model_selection, rating_model, segments
from creditroll.plans.catalogue import SAMPLE_FRACTION, film_table, sample_credits
from creditroll.plans.deliveries import merge_deliveries
from creditroll.plans.ingest import Ingest
from creditroll.plans.learning_curve import TRAIN_PERCENTS, rating_learning_curve
from creditroll.plans.recommendations import TITLES_PER_FILM, similar_titles
from creditroll.plans.reconciliation import CREDIT_HEADERS, CREDIT_KEYS, reconcile_files
from creditroll.plans.report import resolve_report_version, write_report_version
from creditroll.plans.segment_counts import CLUSTER_COUNTS, choose_segment_count
from creditroll.queries.index import all_queries
from creditroll.schema import (
    CREDIT_SCHEMA,
    EXTRACT_SCHEMA,
    FEED_SCHEMA,
    MODEL_EXTRACT_SCHEMA,
    RECORD_SCHEMA,
    TITLED_MODEL_EXTRACT_SCHEMA,
)
from creditroll.session import build_session
from creditroll.sources.commits import Table
from creditroll.sources.csv_export import export_csv
from creditroll.sources.csv_files import read_csv
from creditroll.sources.csv_records import with_headers
from creditroll.sources.tables import read_table
from creditroll.streaming import arrivals, films
from creditroll.streaming.feed import read_feed

TUNING_METHODS = {"bootstrap": tune_by_bootstrap, "cv": tune_by_cross_validation}
STREAMS = {
    "distinct-credits": arrivals.DistinctCredits,
    "rows-per-year": arrivals.RowsPerYear,
    "null-profile": arrivals.DailyNullProfile,
    "films": films.FilmTable,
    "top-genres": films.TopGenresPerYear,
}
MODEL_STREAMS = {
    "rating-scores": arrivals.RatingScores,
    "segment-labels": arrivals.SegmentLabels,
}

INPUT_PATH_HELP = (
    "a Parquet table, an ingest folder, or CSV files if the path ends in .csv"
)


def _read_input(
    spark: SparkSession,
    args: argparse.Namespace,
    path: str | None = None,
    schema: StructType = EXTRACT_SCHEMA,
) -> DataFrame:
    path = path or args.credits
    if path.endswith(".csv"):
        fields = StructType([field for field in schema if field.name != "row_id"])
        return read_csv(
            spark, path, with_headers(fields, dict(args.header)), args.multi_line
        )
    ingested = Ingest(spark, path)
    if ingested.rows.commits():
        return ingested.credits().select(*schema.names)
    return read_table(spark, path, schema)


def _header_option(text: str) -> tuple[str, str]:
    name, equals, header = text.partition("=")
    if not equals or name not in CREDIT_SCHEMA.names:
        raise argparse.ArgumentTypeError(
            f"COLUMN is one of {', '.join(CREDIT_SCHEMA.names)}"
        )
    return name, header


def _load(spark: SparkSession, args: argparse.Namespace, folder: str) -> Ingest:
    tables = Ingest(spark, folder, with_headers(CREDIT_SCHEMA, dict(args.header)))
    if args.csv:
        tables.load_files(args.csv, args.multi_line)
    else:
        tables.load(read_table(spark, args.records, RECORD_SCHEMA))
    return tables


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw CSV into a typed credits table, and count the problems found."""
    tables = _load(spark, args, args.out)
    tables.problems.everything().groupBy("problem").count().orderBy("problem").show()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all catalogue reports, from raw CSV or from typed credits."""
    if args.credits:
        credits = _read_input(spark, args)
    else:
        credits = _load(spark, args, f"{args.out}/extract").credits()
    write_report_version(
        credits, args.out, resolve_report_version(credits, args.out)
    ).show(truncate=False)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check delivered CSV files of any layout against the credits, and show each file's counts."""
    headers = CREDIT_HEADERS | dict(args.header)
    run = reconcile_files(
        args.csv,
        _read_input(spark, args),
        args.out,
        headers,
        args.keys,
        multi_line=args.multi_line,
    )
    run.files.drop("columns").orderBy("file_name").show(truncate=False)


def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export an exact, repeatable sample of the distinct credits as CSV."""
    drawn = sample_credits(_read_input(spark, args), args.fraction, args.seed)
    print(export_csv(drawn, args.out))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit and save the rating model, and show its errors."""
    training = rating_model.train_rating_model(
        _read_input(spark, args),
        _read_input(spark, args, args.model_credits, MODEL_EXTRACT_SCHEMA),
        args.out,
        train_share=args.train_share,
        seed=args.seed,
        tune=(
            partial(tune_by_cross_validation, grid=args.cp)
            if args.cp
            else TUNING_METHODS[args.tuning]
        ),
        vocabulary_size=args.top_values,
    )
    training.tuning.candidate_table(spark).show()
    training.report().show()


def select_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Choose the rating tree's depth and leaf size on folds by film, and save the winner."""
    trials = model_selection.select_rating_model(
        _read_input(spark, args),
        _read_input(spark, args, args.model_credits, TITLED_MODEL_EXTRACT_SCHEMA),
        args.out,
        args.depths,
        args.leaf_sizes,
        seed=args.seed,
        vocabulary_size=args.top_values,
    )
    trials.show(len(args.depths) * len(args.leaf_sizes))


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export any Parquet table as a sparse design matrix, with a new encoder or a saved one."""
    table = spark.read.parquet(args.table)
    target = args.target
    if args.like and args.all_levels:
        raise ValueError(
            "An earlier export's encoder has its own levels; leave out --all-levels"
        )
    if args.like:
        print(
            feature_export.export_delivery(
                table, target, args.like, args.out, args.format
            )
        )
    else:
        export = feature_export.export_feature_matrix
        print(
            export(
                table, target, args.out, args.leave_out, args.format, args.all_levels
            )
        )


def learning_curve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and show the rating model's errors by share of training rows and by complexity."""
    curve = rating_learning_curve(
        _read_input(spark, args),
        _read_input(spark, args, args.model_credits, MODEL_EXTRACT_SCHEMA),
        train_percents=args.train_percents,
        grid=args.cp,
        vocabulary_size=args.top_values,
        seed=args.seed,
    )
    Table(spark, args.out).commit(curve)
    curve.show(len(args.train_percents) * len(args.cp))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a rating for every film that has none, with a saved model."""
    model = rating_model.RatingModel.load(spark, args.model)
    scores = rating_model.predict_unrated_films(
        film_table(_read_input(spark, args)), model
    )
    print(Table(spark, args.out).commit(scores))


def _segment_settings(args: argparse.Namespace) -> dict:
    return {
        "starts": args.starts,
        "seed": args.seed,
        "first_year": args.first_year,
        "vocabulary_sizes": {
            "country": args.top_countries,
            "director_name": args.top_directors,
        },
    }


def segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster recent director credits, and write the segments, their profiles and their model."""
    labelled = segments.write_segments(
        _read_input(spark, args),
        args.out,
        args.profile,
        args.clusters,
        **_segment_settings(args),
    )
    segments.mean_ratings(labelled).show()


def choose_segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare numbers of segments, and label the credits by the best-separated one."""
    candidates = choose_segment_count(
        _read_input(spark, args), args.out, args.clusters, **_segment_settings(args)
    )
    scores = candidates.select(
        "n_clusters", "within_ss", "mean_silhouette", "is_chosen"
    )
    scores.distinct().orderBy("n_clusters").show(len(args.clusters))


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write for every recent film the others most like it in country, genre and director."""
    similar = similar_titles(_read_input(spark, args), args.titles, args.first_year)
    print(Table(spark, args.out).commit(similar))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new deliveries into the stored distinct credits and film table."""
    feed = read_table(spark, args.feed, FEED_SCHEMA)
    merge_deliveries(
        _read_input(spark, args), feed, args.out, buckets=args.buckets
    ).update_films()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a result current from a folder into which the feed's Parquet files arrive."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.out)
    elif args.model:
        job = MODEL_STREAMS[args.job](spark, args.out, args.model)
    else:
        raise ValueError(f"The stream {args.job} needs --model")
    job.start(
        read_feed(spark, args.feed, args.files_per_batch), args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.out:
        print(Table(spark, args.out).commit(result))
    else:
        result.show(args.rows, truncate=40)


def _add_model_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--model-credits", help="the extract to train on; by default the main one"
    )
    sub.add_argument(
        "--top-values",
        type=int,
        default=rating_model.VOCABULARY_SIZE,
        help="how many countries, genres and companies the model tells apart",
    )
    sub.add_argument("--seed", type=int, default=SEED)


def _add_segment_options(sub: argparse.ArgumentParser) -> None:
    sizes = segments.VOCABULARY_SIZES
    sub.add_argument("--starts", type=int, default=segments.STARTS)
    sub.add_argument("--seed", type=int, default=segments.SEED)
    sub.add_argument("--first-year", type=int, default=segments.FIRST_YEAR)
    sub.add_argument("--top-countries", type=int, default=sizes["country"])
    sub.add_argument("--top-directors", type=int, default=sizes["director_name"])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditroll", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--header",
        action="append",
        default=[],
        type=_header_option,
        metavar="COLUMN=HEADER",
        help="the header that a column has in your CSV files, if not the usual one",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks; each file is then read by one task",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, out_help: str, out_required: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument("--out", required=out_required, help=out_help)
        sub.set_defaults(run=run)
        return sub

    def extract_command(run: Callable, out_help: str) -> argparse.ArgumentParser:
        sub = command(run, out_help)
        sub.add_argument(
            "--credits", required=True, help=f"the main extract: {INPUT_PATH_HELP}"
        )
        return sub

    for run in (ingest, report):
        sub = command(run, "folder to write or resume")
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--csv", help="a CSV file, a folder of them or a pattern")
        source.add_argument(
            "--records", help="a Parquet table with one row per CSV record"
        )
        if run is report:
            source.add_argument("--credits", help=INPUT_PATH_HELP)

    sub = extract_command(
        reconcile, "folder of the statuses, malformed records and file counts"
    )
    sub.add_argument(
        "--csv", required=True, help="a CSV file, a folder of them or a pattern"
    )
    sub.add_argument(
        "--keys", nargs="+", default=CREDIT_KEYS, help="columns that identify a row"
    )

    sub = extract_command(sample, "folder of the export")
    sub.add_argument("--fraction", type=float, default=SAMPLE_FRACTION)
    sub.add_argument("--seed", type=int, default=SEED)

    sub = extract_command(train, "folder of the model")
    _add_model_options(sub)
    tuning = sub.add_mutually_exclusive_group()
    tuning.add_argument("--tuning", choices=TUNING_METHODS, default="bootstrap")
    tuning.add_argument(
        "--cp", type=float, nargs="+", help="complexities to cross-validate"
    )
    sub.add_argument("--train-share", type=float, default=rating_model.TRAIN_SHARE)

    sub = extract_command(select_model, "folder of the model")
    _add_model_options(sub)
    sub.add_argument("--depths", type=int, nargs="+", default=model_selection.DEPTHS)
    sub.add_argument(
        "--leaf-sizes", type=int, nargs="+", default=model_selection.LEAF_SIZES
    )

    sub = command(features, "folder of the export")
    sub.add_argument("--table", required=True, help="any Parquet table")
    sub.add_argument("--target", required=True, help="the column to be predicted")
    encoder = sub.add_mutually_exclusive_group()
    encoder.add_argument(
        "--leave-out", nargs="+", default=[], help="columns that predict nothing"
    )
    encoder.add_argument(
        "--like", help="an earlier export, whose encoder is used as it is"
    )
    sub.add_argument(
        "--all-levels", action="store_true", help="one-hot: no level is the baseline"
    )
    sub.add_argument(
        "--format", choices=feature_export.FORMATS, default=feature_export.PARQUET
    )

    sub = extract_command(learning_curve, "folder of the curve")
    _add_model_options(sub)
    sub.add_argument(
        "--cp", type=float, nargs="+", default=CP_GRID, help="complexities to compare"
    )
    sub.add_argument("--train-percents", type=int, nargs="+", default=TRAIN_PERCENTS)

    sub = extract_command(score, "folder of the predictions")
    sub.add_argument("--model", required=True, help="folder of the rating model")

    sub = extract_command(segment, "folder of the segments")
    _add_segment_options(sub)
    sub.add_argument("--clusters", type=int, default=segments.CLUSTERS)
    sub.add_argument(
        "--profile",
        type=int,
        nargs="+",
        default=segments.PROFILED_CLUSTERS,
        help="the segments whose mix of countries is written",
    )

    sub = extract_command(
        choose_segments, "folder of the candidates and the labelled credits"
    )
    _add_segment_options(sub)
    sub.add_argument("--clusters", type=int, nargs="+", default=CLUSTER_COUNTS)

    sub = extract_command(recommend, "folder of the recommendations")
    sub.add_argument(
        "--titles", type=int, default=TITLES_PER_FILM, help="how many per film"
    )
    sub.add_argument("--first-year", type=int, default=segments.FIRST_YEAR)

    sub = extract_command(merge, "folder to write or resume")
    sub.add_argument(
        "--feed", required=True, help="a Parquet table of delivered credits"
    )
    sub.add_argument(
        "--buckets", type=int, help="of a new store; by default as the extract needs"
    )

    sub = command(stream, "folder to write or resume")
    sub.add_argument("job", choices=[*STREAMS, *MODEL_STREAMS])
    sub.add_argument("--feed", required=True, help="folder of the feed")
    sub.add_argument("--model", help="folder of the rating model or the segment model")
    sub.add_argument(
        "--interval", help="such as '10 minutes'; by default, catch up and stop"
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = command(
        query, "folder to write to, instead of showing rows", out_required=False
    )
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    sub.add_argument("--data", required=True, help="folder that holds the input tables")
    sub.add_argument("--rows", type=int, default=20, help="number of rows to show")

    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditroll").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"creditroll {args.command}: {error}\n")
