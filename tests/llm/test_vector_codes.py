import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.llm import queries, vector_codes
from creditroll.llm.value_dictionaries import ValueDictionaries
from creditroll.llm.vector_codes import Codebooks
from tests.llm.checks import assert_plan_lacks, assert_rows, sha256
from tests.llm.corpora import with_clashing_columns


def brute_force(rows):
    """Compute expected `vector_codes` rows from `(vec_id, vector, label)` using Python integers."""
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows = sorted(
        (row for row in valid_rows if all(map(math.isfinite, row[1]))),
        key=lambda r: r[:2],
    )
    fixed_point = [
        [math.floor(4096 * value) for value in vector] for _, vector, _ in valid_rows
    ]
    sub_dim = len(fixed_point[0]) // 8
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []

    def find_nearest(subvector, codebook):
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, entry, strict=True))
            for entry in codebook
        ]
        return distances.index(min(distances)), min(distances)

    for subspace in range(8):
        subvectors = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim]
            for vector in fixed_point
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [find_nearest(v, codebook)[0] for v in subvectors]
            for cluster in set(assignments):
                members = [
                    v
                    for v, assigned in zip(subvectors, assignments, strict=True)
                    if assigned == cluster
                ]
                codebook[cluster] = [
                    sum(values) // len(members) for values in zip(*members, strict=True)
                ]
        components += [value for entry in codebook for value in entry]
        for i, (cluster, distance) in enumerate(
            find_nearest(v, codebook) for v in subvectors
        ):
            codes[i] += f"{cluster:02x}"
            errors[i] += distance
    error_by_label = Counter()
    digest = sha256(",".join(map(str, components)))
    for (*_, label), error in zip(valid_rows, errors, strict=True):
        error_by_label[label] += error
    results = zip(valid_rows, codes, errors, strict=True)
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in results
    ]


def write_vectors(tmp_path, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(types)), tmp_path / "embeddings.parquet"
    )
    return str(tmp_path)


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def test_vector_codes_match_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]
    assert_rows(queries.vector_codes(spark, small_dir), brute_force(rows))


def test_small_blocks_handle_ties_duplicates_null_labels_and_invalid_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 100)
    rng = random.Random(0)
    vectors = [[rng.randint(-3, 3) / 4096 - 1e-9 for _ in range(16)] for _ in range(80)]
    rows = [
        (n - 40, vector, rng.choice([None, 1, 2])) for n, vector in enumerate(vectors)
    ]
    rows += [(100 + n, vectors[0], None) for n in range(40)] + [rows[3], (-99, None, 1)]
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows += [
        (-100 - n, [value, *vectors[0][1:]], 1)
        for n, value in enumerate(invalid_values)
    ]
    assert_rows(
        queries.vector_codes(spark, write_vectors(tmp_path, rows)), brute_force(rows)
    )


@pytest.mark.parametrize("length", [0, 8])
def test_fewer_vectors_than_entries_give_smaller_codebooks(spark, tmp_path, length):
    rows = [(n, [n / 7] * length, 0) for n in (3, 1, 2)]
    assert_rows(
        queries.vector_codes(spark, write_vectors(tmp_path, rows)), brute_force(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert queries.vector_codes(spark, write_vectors(tmp_path, rows)).collect() == []


def test_invalid_vectors_are_retained_with_null_codes(spark):
    rows = [
        (None, [2.0] * 3),
        (5, [1.0] * 3),
        (0, [1.0]),
        (1, []),
        (2, [1e30, 0.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))
    encoded_df = Codebooks.train(vectors_df, parts=2).with_codes(vectors_df)
    expected = [
        (None, b"\1\1", 0),
        (5, b"\0\0", 0),
        *((n, None, None) for n in range(3)),
    ]
    assert_rows(encoded_df.select("vec_id", "code", "error"), expected)
    assert (
        encoded_df.columns == vectors_df.columns
        and encoded_df.first()["_coded"] == "theirs"
    )
    assert_plan_lacks(encoded_df, "Exchange")


def test_reloaded_codebooks_decode_with_reported_reconstruction_error(spark, tmp_path):
    points = np.random.default_rng(0).normal(0, 0.2, (60, 10))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist())).coalesce(2)
    Codebooks.train(vectors_df, parts=3, entries=20, iterations=1).save(spark, tmp_path)
    codebooks = Codebooks.load(spark, tmp_path)
    for row in (
        codebooks.with_codes(vectors_df)
        .withColumn("back", codebooks.decode(F.col("code")))
        .collect()
    ):
        differences = np.floor(4096 * np.array(row.back)) - np.floor(
            4096 * points[row.vec_id]
        )
        assert (differences**2).sum() == row.error


def test_dictionary_encoded_distances_match_direct_computation():
    block = np.random.default_rng(1).integers(-20, 20, (5000, 4))
    dictionaries = ValueDictionaries.from_row(*ValueDictionaries.of(block).to_row())
    expected = ((block[:, None] - block[:16]) ** 2).sum(axis=2)
    assignments, min_distances = dictionaries.nearest(block[:16])
    assert [len(values) for values in dictionaries.values] == [40] * 4
    assert (assignments == expected.argmin(axis=1)).all() and (
        min_distances == expected.min(axis=1)
    ).all()
