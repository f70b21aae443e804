"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

If two fingerprints have a small Hamming distance, at least one of their segments differs in very few
bits. All distinct fingerprints are indexed by each segment. A fingerprint probes every value in a
small Hamming ball around its own segment, and each candidate is verified against the full distance.

Each index is partitioned into cells by the segment's leading bits, and a fingerprint is routed only
to the cells that its ball overlaps. Skewed cells are split into tiles. Each tile returns a spanning
forest of its edges, so a large group of near duplicates is never expanded into all of its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import nested_literal, unique_column_name
from creditroll.llm.arrays import slice_by_size, concat_ranges
from creditroll.llm.batches import make_batch_udf
from creditroll.llm.components import LINK_SCHEMA, UnionFind, connected_components
from creditroll.llm.expressions import document_key, text_or_empty
from creditroll.operators.joins import balanced_join, lookup_join
from creditroll.scratch import eager_shuffle_cleanup, write_scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Approximate per-task limit, applied separately to index entries and to probes.
TILE_ROWS = 100_000

_BITS = 64
_CANDIDATES_PER_STEP = 1_000_000
_HASHES_PER_STEP = 2**16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the text, as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII
    whitespace, A to Z are lowercased, and repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle. Returns 0 if the text is null or has no words.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(content, shingle_words) for content in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_batch_udf(lambda: compute_fingerprints, "long")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `(doc_id, text_hash, fingerprint, component_id, is_first)` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, so all texts
    without words form one group. Links depend only on the text, not on the id. `component_id` is the
    smallest id in the row's connected component, including its own, and is null only if every id in
    the component is null. `is_first` flags the document with that smallest id, with ties between
    different texts broken by `text_hash`. Duplicate rows get identical results.
    """
    doc_key = document_key(doc_id, text)
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    with eager_shuffle_cleanup(docs.sparkSession):
        hashed_docs = docs.select(
            doc_key.alias("key"),
            simhash(text_or_empty(text), shingle_words).alias("node"),
        )
        hashed_docs = write_scratch(hashed_docs.select("key.*", "node"))
        nodes = write_scratch(
            hashed_docs.groupBy("node").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            find_hamming_links(nodes.select("node"), max_distance)
        )
        node_roots = nodes.join(roots.hint("merge"), "node", "left")
        node_roots = write_scratch(
            node_roots.withColumn("root", F.coalesce("root", "node"))
        )
        first_docs = write_scratch(
            node_roots.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups = write_scratch(
            balanced_join(node_roots.drop("first"), first_docs, ["root"]).drop("root")
        )
    return balanced_join(hashed_docs, groups, ["node"]).select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: its first document, with all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    join_key = unique_column_name(docs, "_document")
    # String keys need no cast, so the join reuses the shuffle from `dropDuplicates`.
    key_json = F.to_json(F.struct("doc_id", "text_hash")).alias(join_key)
    first_keys = groups.filter("is_first").select(key_json).distinct()
    deduplicated = docs.withColumn(
        join_key, F.to_json(document_key(doc_id, text))
    ).dropDuplicates([join_key])
    return deduplicated.join(first_keys.hint("merge"), join_key).drop(join_key)


def find_hamming_links(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_count: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(node, parent)` edges between distinct fingerprints.

    The edges yield the same connected components as linking every pair within `max_distance`.
    `segment_count` and `tile_rows` only affect performance. The default is three segments, or two
    when there are enough fingerprints that larger Hamming balls cost less than false positives.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must be between 0 and 15, not {max_distance}")
    n_nodes = nodes.count()
    segment_counts = (
        [segment_count] if segment_count else range(2, max(3, max_distance // 2 + 2))
    )
    segments = min(
        (_plan_segments(n_segments, max_distance) for n_segments in segment_counts),
        key=lambda plan: sum(segment.lookup_cost(n_nodes) for segment in plan),
    )
    cell_bits = min(
        (2 * n_nodes // tile_rows).bit_length(), *(s.width for s in segments)
    )

    def link_tile(tile):
        segment = segments[tile["segment"][0].as_py()]
        return pa.table(_link_tile(tile, segment, cell_bits, max_distance))

    tiles = _split_into_tiles(_route_to_cells(nodes, segments, cell_bits), tile_rows)
    return tiles.groupBy("segment", "cell", "tile").applyInArrow(link_tile, LINK_SCHEMA)


@dataclass(frozen=True)
class _Segment:
    shift: int
    width: int
    radius: int

    def of(self, fingerprints: np.ndarray, n_bits: int) -> np.ndarray:
        """Extract the lowest `n_bits` bits of this segment from each fingerprint."""
        return fingerprints >> self.shift & (1 << n_bits) - 1

    def lookup_cost(self, n_entries: int) -> float:
        ball_size = sum(
            math.comb(self.width, distance) for distance in range(self.radius + 1)
        )
        return ball_size * (1 + n_entries / 2**self.width)


def _plan_segments(n_segments: int, max_distance: int) -> list[_Segment]:
    """Split the fingerprint into segments and assign each a search radius.

    A pair outside every radius differs in at least `sum(radius + 1) = max_distance + 1` bits.
    """
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    radii = [(max_distance + 1 + i) // n_segments - 1 for i in range(n_segments)]
    return [
        _Segment(bounds[i], bounds[i + 1] - bounds[i], radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return every XOR mask that flips at most `radius` of the lowest `n_bits` bits."""
    bit_masks = [1 << bit for bit in range(n_bits)]
    return [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(bit_masks, size)
    ]


def _route_to_cells(
    nodes: DataFrame, segments: list[_Segment], cell_bits: int
) -> DataFrame:
    """Route each fingerprint to its own cells as an entry, and to all cells in range as a probe.

    A probe's `radius` is the distance remaining for the bits within the cell. It is null for entries.
    """
    routes = [
        {
            "segment": i,
            "shift": s.shift + s.width - cell_bits,
            "flip": mask,
            "radius": radius,
        }
        for i, s in enumerate(segments)
        for mask, radius in [
            (0, None),
            *(
                (mask, s.radius - mask.bit_count())
                for mask in _hamming_ball_masks(cell_bits, s.radius)
            ),
        ]
    ]
    route_type = "array<struct<segment: int, shift: int, flip: long, radius: int>>"
    cell = F.expr(f"shiftright(node, shift) & {2**cell_bits - 1}").bitwiseXOR(
        F.col("flip")
    )
    routed = nodes.select("node", F.inline(nested_literal(routes, route_type)))
    return routed.select("segment", cell.alias("cell"), "node", "radius")


def _split_into_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed cells into entry blocks and probe blocks, with one tile per combination."""
    is_entry = F.col("radius").isNull()
    block_counts = routed.groupBy("segment", "cell").agg(
        F.ceil(F.count_if(is_entry) / tile_rows).alias("entry_blocks"),
        F.ceil(F.count_if(~is_entry) / tile_rows).alias("probe_blocks"),
    )
    joined = lookup_join(
        routed, block_counts.filter("probe_blocks > 1"), ["segment", "cell"], "left"
    )
    n_rows, n_cols = (
        F.greatest(name, F.lit(1)) for name in ("entry_blocks", "probe_blocks")
    )
    row_index, col_index = (
        F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (n_rows, n_cols)
    )
    row_tiles = F.sequence(row_index * n_cols, (row_index + 1) * n_cols - 1)
    col_tiles = F.sequence(col_index, n_rows * n_cols - 1, n_cols)
    tile = F.explode(F.when(is_entry, row_tiles).otherwise(col_tiles))
    return joined.select("segment", "cell", tile.alias("tile"), "node", "radius")


def _link_tile(
    tile: pa.Table, segment: _Segment, cell_bits: int, max_distance: int
) -> pa.RecordBatch:
    key_bits = segment.width - cell_bits
    nodes = tile["node"].to_numpy()
    radii = tile["radius"].fill_null(-1).to_numpy()
    order = np.argsort(segment.of(nodes, key_bits))
    nodes, radii = nodes[order], radii[order]
    union_find = UnionFind(nodes)
    node_indices = union_find.places(nodes)
    keys = segment.of(nodes, key_bits)
    entries = np.flatnonzero(radii < 0)
    entry_keys = keys[entries]

    for mask in _hamming_ball_masks(key_bits, segment.radius):
        probes = np.flatnonzero(radii >= mask.bit_count())
        match_starts = np.searchsorted(entry_keys, keys[probes] ^ mask)
        match_counts = (
            np.searchsorted(entry_keys, keys[probes] ^ mask, side="right")
            - match_starts
        )
        for chunk in slice_by_size(match_counts, _CANDIDATES_PER_STEP):
            left = np.repeat(probes[chunk], match_counts[chunk])
            right = entries[concat_ranges(match_starts[chunk], match_counts[chunk])]
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            union_find.unite(
                node_indices[left[is_match]], node_indices[right[is_match]]
            )
    return union_find.links()


def _fingerprint(content: bytes, shingle_words: int) -> bytes:
    # On bytes, `lower` and `split` only handle ASCII letters and ASCII whitespace.
    words = content.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
