from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from creditroll.frames import create_local_df
from creditroll.llm import queries
from creditroll.llm.sharding import assign_shards, write_shards
from tests.llm.checks import assert_rows, write_corpus
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shards_are_balanced_and_duplicates_are_colocated(spark, medium_dir):
    rows = queries.shard_assignment(spark, medium_dir).collect()
    sizes = shard_sizes(rows)
    target_size = sizes.total() / 8
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(8))
    assert all(abs(size - target_size) <= max_doc_size for size in sizes.values())
    shards_by_content = defaultdict(list)
    for row in rows:
        shards_by_content[row.size, row.text_crc32].append(row.shard)
    assert all(len(set(s)) == 1 for s in shards_by_content.values())


def reference_shard_assignments(units, first_shard, n_shards, root_widths=None):
    """Map the text of each `(text, size, point)` unit to a shard using an in-memory k-d tree."""
    if n_shards == 1 or not units:
        return {text: first_shard for text, _, _ in units}
    axes = list(zip(*[point for *_, point in units], strict=True))
    widths = [
        len(set(vals)) - 1 if isinstance(vals[0], str) else max(vals) - min(vals)
        for vals in axes
    ]
    root_widths = root_widths or widths
    axis = max(range(len(axes)), key=lambda i: widths[i] / (root_widths[i] or 1))
    n_left = (n_shards + 1) // 2
    sides = ([], [])
    cumulative_size = 0
    left_target_size = sum(size for _, size, _ in units) * n_left / n_shards
    for unit in sorted(
        units, key=lambda u: (u[2][axis], xxh64_intdigest(u[0], 42) ^ 2**63)
    ):
        sides[cumulative_size + unit[1] / 2 > left_target_size].append(unit)
        cumulative_size += unit[1]
    left = reference_shard_assignments(sides[0], first_shard, n_left, root_widths)
    return left | reference_shard_assignments(
        sides[1], first_shard + n_left, n_shards - n_left, root_widths
    )


def test_shard_assignment_matches_reference_kd_tree(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    points_by_text = defaultdict(list)
    for doc in docs:
        points_by_text[doc["text"].encode()].append(
            [doc[name] for name in queries.SHARD_DIMENSIONS]
        )
    units = [
        (text, (len(text) + 1) * len(points), min(points))
        for text, points in points_by_text.items()
    ]
    shards = reference_shard_assignments(units, 0, 8)
    expected = [(doc["doc_id"], shards[doc["text"].encode()]) for doc in docs]
    assert_rows(
        queries.shard_assignment(spark, medium_dir).select("doc_id", "shard"), expected
    )


def test_oversized_duplicate_groups_get_dedicated_shards(spark):
    rows = enumerate(
        ["same text"] * 40 + [f"text {n:04}" for n in range(60)] + ["also same"] * 20
    )
    assignments = assign_shards(
        make_documents_df(spark, rows), ["doc_id"], shards=6
    ).collect()
    assert shard_sizes(assignments) == dict(enumerate([150, 150, 150, 150, 400, 200]))


def test_edge_case_rows_are_assigned_exactly_once(spark, tmp_path):
    assignments = queries.shard_assignment(
        spark, write_corpus(tmp_path, make_edge_case_rows())
    )
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (n, len(content) + 1, crc32(content), "bytes", None) for n, content in encoded
    ]
    assert_rows(assignments.drop("shard", "slot"), expected)
    assert set(shard_sizes(assignments.collect())) <= set(range(8))


def test_splits_on_widest_dimension(spark, many_partitions):
    grid = [
        (8 * x + y, f"{x}{y}", x, f"label {y}", 0.5) for x in range(8) for y in range(8)
    ]
    docs = create_local_df(
        spark, grid, "doc_id long, text string, x int, y string, flat double"
    )
    assignments = assign_shards(docs, ["flat", "x", "y"], shards=4).select(
        "doc_id", "shard"
    )
    assert_rows(
        assignments,
        [(8 * x + y, 2 * (x // 4) + y // 4) for x in range(8) for y in range(8)],
    )


def test_medians_are_weighted_by_bytes(spark):
    docs = make_documents_df(
        spark, [(0, "a" * 59), *((n, f"text no {n}") for n in range(1, 7))]
    )
    assignments = assign_shards(docs, ["doc_id"], shards=2).select(
        "doc_id", "shard", "slot"
    )
    assert_rows(assignments, [(0, 0, 0), *((n, 1, n - 1) for n in range(1, 7))])


def test_spread_copies_balances_duplicate_rows_and_skewed_values(
    spark, many_partitions
):
    values = [1.0, 1.0, 1.0, None, float("nan"), float("inf")]
    rows = [(0, "same text", 1.0)] * 200 + [
        (n, f"text {n:04}", values[n % 6]) for n in range(300)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, value double")
    options = {"target_bytes": 1000, "spread_copies": True}
    assignments = assign_shards(docs.repartition(5), ["value"], **options)
    assert shard_sizes(assignments.collect()) == {shard: 1000 for shard in range(5)}
    assert_rows(
        assign_shards(docs.coalesce(1), ["value"], **options), assignments.collect()
    )


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    rows = [(n % 25 or None, generate_text(n % 20, 10)) for n in range(110)] + [
        (1, None),
        (1, ""),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    path = str(tmp_path / "shards")
    assignments = assign_shards(docs, ["doc_id", "odd.name"], shards=2)
    write_shards(docs, assignments, path)
    written_df = spark.read.parquet(path)
    assert_rows(written_df.drop("shard", "slot"), docs.drop("shard", "slot").collect())
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_rows(
        written_df.select(*assignment_cols),
        assignments.select(*assignment_cols).collect(),
    )


def test_single_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, many_partitions, tmp_path
):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(200)])
    write_shards(
        docs, assign_shards(docs, ["doc_id"], shards=1), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(200))


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_valid_sizing_option(spark, sizes):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), [], **sizes)
