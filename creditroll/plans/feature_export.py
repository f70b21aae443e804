"""Export any table as a sparse design matrix, and apply the same encoding to later deliveries.

An export contains `rows` and the `encoder` that produced them, and is replaced as a unit. Rows are
written as Parquet with a `pyspark.ml` vector, or as LIBSVM text, which most other ML tools read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import column, require_columns
from creditroll.operators.cleaning import drop_incomplete_rows, drop_columns
from creditroll.operators.design import DesignEncoder
from creditroll.sources import storage
from creditroll.sources.exports import get_current_export, publish

FORMATS = PARQUET, LIBSVM = "parquet", "libsvm"


def export_feature_matrix(
    table: DataFrame,
    target: str,
    path: str,
    leave_out: Sequence[str] = (),
    file_format: str = PARQUET,
    all_levels: bool = False,
) -> str:
    """Fit an encoder and export the rows with no missing target or predictor values.

    Every column except `target` and those in `leave_out` is a predictor. Parquet output contains
    the non-predictor columns unchanged, then `features` and `unseen_columns`. With `all_levels`,
    categories are one-hot encoded without dropping a reference level. Returns the export directory.
    """
    predictors = drop_columns(table, [target, *leave_out]).columns
    complete_rows = drop_incomplete_rows(table, [target, *predictors])
    encoder = DesignEncoder.fit(complete_rows, predictors, all_levels)
    return _export(complete_rows, encoder, target, path, file_format)


def export_delivery(
    delivery: DataFrame,
    target: str,
    matrix_path: str,
    path: str,
    file_format: str = PARQUET,
) -> str:
    """Export a delivery using the encoder saved at `matrix_path`, without refitting it.

    Rows with missing predictors are dropped. The target may be null, written as NaN in LIBSVM.
    """
    encoder = load_encoder(delivery.sparkSession, matrix_path)
    require_columns(delivery, [target, *encoder.names], "The delivery")
    return _export(
        drop_incomplete_rows(delivery, encoder.names),
        encoder,
        target,
        path,
        file_format,
    )


def load_encoder(spark: SparkSession, path: str) -> DesignEncoder:
    """Load the encoder from the export at `path`."""
    return DesignEncoder.of(_read_export_table(spark, path, "encoder"))


def read_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded rows from the Parquet export at `path`."""
    return _read_export_table(spark, path, "rows")


def _read_export_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        storage.escape_glob(f"{get_current_export(spark, path)}/{table_name}")
    )


def _export(
    df: DataFrame, encoder: DesignEncoder, target: str, path: str, file_format: str
) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"The format is one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    output_cols = ("features", "unseen_columns")
    if conflicts := [
        name for name in output_cols if name in df.columns and name not in encoder.names
    ]:
        raise ValueError(
            f"An export adds the columns {', '.join(conflicts)} itself; rename yours"
        )
    encoded = encoder.encode(df).drop(
        *[name for name in encoder.names if name not in output_cols]
    )
    if file_format == LIBSVM:
        label = F.coalesce(column(target).cast("double"), F.lit(float("nan")))
        encoded = encoded.select(label.alias("label"), "features")

    def write_export(export_dir: str) -> None:
        encoder.positions.write.parquet(f"{export_dir}/encoder")
        encoded.write.save(f"{export_dir}/rows", file_format)

    return publish(df.sparkSession, path, write_export)
