"""Queries that run each corpus operator with default settings, given a session and data directory.

Results are compact audit tables, with hashes in place of long values. Where practical, a `*_SQL`
constant holds the equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm import quality
from creditroll.llm.abuse import with_abuse_rule
from creditroll.llm.bpe import BpeTokenizer
from creditroll.llm.decontamination import find_contamination
from creditroll.llm.expressions import text_or_empty, total_length
from creditroll.llm.html_text import with_main_text
from creditroll.llm.language_model import LanguageModel
from creditroll.llm.licence_training import train_licence_model
from creditroll.llm.licences import with_licences
from creditroll.llm.packing import pack_texts, piece_tokens
from creditroll.llm.sharding import assign_shards
from creditroll.llm.simhash import near_duplicate_groups
from creditroll.llm.suffix_dedup import with_repeated_spans, remove_spans
from creditroll.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
    tokenizer_path,
)
from creditroll.llm.token_counts import with_token_counts
from creditroll.llm.vector_codes import Codebooks
from creditroll.operators.joins import lookup_join
from creditroll.scratch import write_scratch

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    with_counts = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_MODEL)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spans duplicated from earlier documents and hash each deduplicated text."""
    content = text_or_empty("text").cast("binary")
    spans = F.col("repeated_spans")
    return with_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        _size_as_long(spans).alias("n_spans"),
        F.sha2(remove_spans(content, spans), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokens = BpeTokenizer(tokenizer_path(ENCODING_VOCABULARY)).round_trip(F.col("text"))
    docs = read_documents(spark, data_dir)
    ids = F.col("tokens.ids")
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        _size_as_long(ids).alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and count unconfirmed notices that need review.

    `licence` is the family of the highest-probability confirmed notice, or `unknown`. `licences`
    lists all confirmed families.
    """
    docs = read_documents(spark, data_dir)
    notices = F.col("licence_notices")
    confirmed = F.filter(notices, lambda notice: notice["confirmed"])
    top_notice = F.array_max(
        F.transform(confirmed, lambda notice: notice.dropFields("paragraph"))
    )
    return with_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        F.coalesce(top_notice["family"], F.lit("unknown")).alias("licence"),
        top_notice["probability"].alias("probability"),
        top_notice["template_match"].alias("template_match"),
        F.array_join("licences", ",").alias("licences"),
        _size_as_long(confirmed).alias("n_notices"),
        (_size_as_long(notices) - _size_as_long(confirmed)).alias("n_unconfirmed"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of roughly equal byte size.

    `law` is the balancing criterion, always bytes. `grown_shard` is null because adding a shard
    moves the k-d tree's split points, so no assignment can be guaranteed after resharding.
    """
    assignments = assign_shards(
        read_documents(spark, data_dir), SHARD_DIMENSIONS, shards=SHARDS
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), placed AS (
  SELECT row_no, is_item, id, least(len(words), 10) AS own_n,
    generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM worded
), onward AS (
  SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
    ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
  FROM placed
), windows AS (
  SELECT row_no, is_item, id, own_n, place, n, array_to_string(next_words[1 : n], ' ') AS w
  FROM onward JOIN (SELECT DISTINCT own_n AS n FROM placed WHERE is_item) ON n <= len(next_words)
), hits AS (
  SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.n)) AS word_no
  FROM windows d JOIN windows i USING (w)
  WHERE NOT d.is_item AND i.is_item AND i.n = i.own_n
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit,
  count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  count(word_no) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus with a 20% holdout."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.train(docs.filter(~F.col("held_out")))
    return model.with_scores(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), phrases AS (
  SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
  FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
  WINDOW w AS (PARTITION BY row_no ORDER BY place)
  QUALIFY phrase IS NOT NULL
), repeated AS (
  SELECT row_no, count(DISTINCT place + step) AS n
  FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(3) steps(step)
  GROUP BY row_no
), uses AS (
  SELECT row_no, doc_id, unnest(regexp_extract_all(lower(body), '[\pL\pN]+')) AS word FROM texts
), insults AS (
  SELECT row_no, count(*) AS n_insults FROM uses
  WHERE word IN (
    SELECT word FROM (SELECT DISTINCT * FROM uses) JOIN labels USING (doc_id)
    GROUP BY word HAVING sum(toxic) >= 0.75 * (count(toxic) + 1))
  GROUP BY row_no HAVING count(DISTINCT word) > 1
), measured AS (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
    coalesce(n_insults, 0) AS n_insults
  FROM texts LEFT JOIN repeated USING (row_no) LEFT JOIN insults USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
  NOT (base_failed OR 10 * n_symbols > n_words
    OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
    OR 10 * n_letter_words < 7 * n_words OR 2 * n_dup_lines > n_lines
    OR 200 * n_insults > n_words) AS kept
FROM measured
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it fails a base rule and whether it is kept."""
    output_measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    base_failures = [
        r.rejects(F.col(r.measure.__name__), F.col("n_words"))
        for r in quality.BASE_RULES
    ]
    docs = read_documents(spark, data_dir)
    rules = with_abuse_rule(quality.RULES, docs, read_labels(spark, data_dir))
    return quality.with_quality(docs, rules, output_measures).select(
        "doc_id",
        *[measure.__name__ for measure in output_measures],
        reduce(or_, base_failures).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite embedding to an 8-byte code and report per-vector and per-label error.

    The codebook digest indicates whether codes from two tables are comparable.
    """
    vectors = read_embeddings(spark, data_dir)
    codebooks = Codebooks.train(vectors)
    quantized = write_scratch(
        codebooks.with_codes(vectors).select("vec_id", "label", "code", "error")
    )
    label_errors = quantized.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(
        str(value) for codebook in codebooks.by_part() for value in codebook.flat
    )
    return lookup_join(quantized, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    sequences = pack_texts(
        read_documents(spark, data_dir),
        tokenizer_path(ENCODING_VOCABULARY),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    piece = F.col("piece")
    return sequences.withColumn("piece", F.explode("pieces")).select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        F.crc32(piece_tokens(F.col("tokens"), piece)).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def _size_as_long(array_col: Column) -> Column:
    return F.size(array_col).cast("long")
