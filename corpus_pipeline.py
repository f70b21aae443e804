"""Clean, deduplicate and tokenize raw documents for language model training.

    python corpus_pipeline.py DATA_DIR OUT [--work FOLDER]

Each stage reads the previous stage's output and checkpoints its own as Parquet. Losing an executor,
or restarting with the same work directory, therefore recomputes at most part of one stage. Unless
documented otherwise, every stage returns empty output for empty input and passes extra columns
through, regardless of their names.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import unique_column_name
from creditroll.llm.abuse import with_abuse_rule
from creditroll.llm.bpe import BpeTokenizer
from creditroll.llm.decontamination import drop_contaminated
from creditroll.llm.expressions import WORD_PATTERN
from creditroll.llm.quality import RULES, drop_low_quality
from creditroll.llm.queries import ENCODING_VOCABULARY
from creditroll.llm.simhash import drop_near_duplicates
from creditroll.llm.suffix_dedup import remove_repeated_passages
from creditroll.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_path,
)
from creditroll.scratch import eager_shuffle_cleanup, create_scratch_dir
from creditroll.session import build_session
from creditroll.sources.commits import Table
from creditroll.sources.storage import exists
from creditroll.sources.tables import table_path

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are kept or dropped together. If the data directory has a `labels` table, an
    abuse rule is also learned and applied.
    """
    return drop_low_quality(
        docs, with_abuse_rule(RULES, docs, read_labels(spark, data_dir))
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group (smallest id, nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars`.

    Documents with no words are dropped, including those that started with none. Rows with the same
    id are not deduplicated against each other, and rows with a null id are left unchanged.
    """
    deduped = remove_repeated_passages(docs).filter(F.col("text").rlike(WORD_PATTERN))
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark in the data directory.

    Duplicate rows are kept or dropped together. Documents with no words are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the `decoded` text to every row, including duplicates.

    Existing columns with these names are overwritten. Null or empty text produces no tokens.
    """
    tokens = BpeTokenizer(tokenizer_path(ENCODING_VOCABULARY)).round_trip(F.col("text"))
    temp_col = unique_column_name(docs, "_tokens")
    ids = F.col(temp_col)["ids"]
    decoded = F.col(temp_col)["decoded"]
    columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "decoded": decoded,
    }
    return docs.withColumn(temp_col, tokens).withColumns(columns).drop(temp_col)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty DataFrame.

    Each stage is checkpointed by name under `work_dir`, which defaults to a new scratch directory.
    Completed stages are skipped unless the input tables have changed since they ran.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = f"{work_dir or create_scratch_dir(spark, 'corpus')}/input-{_input_fingerprint(spark, sf_dir)}"
    with eager_shuffle_cleanup(spark):
        for stage_no, (name, stage) in enumerate(STAGES, start=1):
            checkpoint = Table(spark, f"{checkpoint_dir}/{stage_no}-{name}")
            if not checkpoint.has(0):
                log.info("Running %s", name)
                checkpoint.commit(stage(spark, docs, sf_dir), 0)
            docs = checkpoint.read(0)
    return docs


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [
        table_path(data_dir, name) for name in ("documents", "benchmark", "labels")
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([path for path in paths if exists(spark, path)])
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{digest % 2**64:016x}"


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the tokenized documents")
    parser.add_argument(
        "--work", help="folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.work).write.parquet(args.out)


if __name__ == "__main__":
    main()
