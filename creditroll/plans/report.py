"""The whole catalogue analysis as one restartable job, from raw CSV records to report tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import columns, create_local_df
from creditroll.functions.fingerprints import fingerprint
from creditroll.operators.profiling import glance
from creditroll.operators.sampling import sample_fraction
from creditroll.plans import profiles, rankings, runtimes, trends
from creditroll.plans.catalogue import SAMPLE_FRACTION, distinct_credits, film_table
from creditroll.plans.ingest import Ingest
from creditroll.schema import EXTRACT_SCHEMA
from creditroll.scratch import materialize
from creditroll.sources.commits import Table
from creditroll.sources.csv_export import CsvTable

# Reports end in small stages that underutilise the cluster, so run several concurrently.
CONCURRENT_REPORTS = 6


class Report(NamedTuple):
    """An analysis and its input table: `distinct_credits` or `films`."""

    reads: str
    compute: Callable[[DataFrame], DataFrame]
    as_csv: bool = False


# Analyses that filter before selecting a title's first row read the distinct credits, since
# deduplication preserves every first occurrence.
REPORTS = {
    "null_profile": Report("distinct_credits", profiles.null_profile),
    "schema_profile": Report("distinct_credits", glance),
    "rating_summary": Report("distinct_credits", profiles.rating_summary),
    "rating_density": Report("distinct_credits", profiles.rating_density),
    "rating_density_by_genre": Report(
        "distinct_credits", partial(profiles.rating_density, by=["genre"])
    ),
    "rating_runtime_trend": Report("films", runtimes.rating_runtime_trend),
    "rating_runtime_corr": Report("films", runtimes.rating_runtime_corr),
    "sample_export": Report(
        "distinct_credits",
        partial(sample_fraction, fraction=SAMPLE_FRACTION),
        as_csv=True,
    ),
    "missing_by_year": Report("distinct_credits", profiles.missing_by_year),
    "rows_per_year": Report("distinct_credits", profiles.rows_per_year),
    "top_genres_per_year": Report("films", rankings.top_genres_per_year),
    "recent_top_genres": Report("films", rankings.recent_top_genres),
    "top_genres_by_count": Report("distinct_credits", rankings.top_genres_by_count),
    "top_companies_per_decade": Report("films", rankings.top_companies_per_decade),
    "top_directors": Report("films", rankings.top_directors),
    "genre_rating_trend": Report("distinct_credits", trends.genre_rating_trend),
    "genre_yoy_change": Report("distinct_credits", trends.genre_yoy_change),
    "low_rated_titles": Report("distinct_credits", trends.low_rated_titles),
}


def report_table(spark: SparkSession, out_dir: str, name: str) -> Table:
    """Return a report's output table. Call `latest()` on it to read the current report."""
    path = f"{out_dir}/reports/{name}"
    return (
        CsvTable(spark, path, EXTRACT_SCHEMA)
        if REPORTS[name].as_csv
        else Table(spark, path)
    )


def write_reports(records: DataFrame, out_dir: str) -> DataFrame:
    """Ingest raw records, write all `REPORTS` under `out_dir`, and return `report_name, n_rows`.

    Each load of new files creates a new version of the reports.
    """
    ingest = Ingest(records.sparkSession, f"{out_dir}/extract")
    version = ingest.load(records)
    return write_report_version(ingest.credits(), out_dir, version)


def resolve_report_version(credits: DataFrame, out_dir: str) -> int:
    """Return the latest version if the typed credits are unchanged, else register a new one."""
    spark = credits.sparkSession
    hashes = credits.select(*fingerprint(columns(EXTRACT_SCHEMA.names)))
    sums = [
        F.sum(F.col(name).cast("decimal(38, 0)")).alias(name) for name in hashes.columns
    ]
    digest = materialize(hashes.agg(*sums))
    inputs = Table(spark, f"{out_dir}/inputs")
    next_version = max(
        inputs.next_number(), Table(spark, f"{out_dir}/distinct_credits").next_number()
    )
    if inputs.has(next_version - 1) and inputs.latest().first() == digest.first():
        return next_version - 1
    inputs.commit(digest, next_version)
    return next_version


def write_report_version(credits: DataFrame, out_dir: str, version: int) -> DataFrame:
    """Write any reports missing from `version`, using typed credits; see `write_reports`.

    The two large shuffles, for distinct credits and for films, run once and their output is stored.
    """
    spark = credits.sparkSession
    credits = credits.select(*EXTRACT_SCHEMA.names)

    def commit_and_read(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{out_dir}/{name}")
        table.commit(df, version)
        return table.read(version)

    distinct = commit_and_read("distinct_credits", distinct_credits(credits))
    inputs = {
        "distinct_credits": distinct,
        "films": commit_and_read("films", film_table(credits)),
    }

    def write_report(name: str) -> tuple[str, int]:
        report = REPORTS[name]
        table = report_table(spark, out_dir, name)
        if not table.has(version):
            table.commit(report.compute(inputs[report.reads]), version)
        return name, table.read(version).count()

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        # Each wrapper holds its own copy of this thread's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in REPORTS
        ]
    return create_local_df(
        spark,
        [future.result() for future in futures],
        "report_name string, n_rows bigint",
    )
