import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.fs as pafs
import pytest
from pyspark import SparkFiles

from creditroll.llm import batches, hash_arrays, queries
from creditroll.llm.hash_arrays import ShardedHashTable
from creditroll.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from tests.llm.checks import write_corpus
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "END"]


def extract_ngrams(text, order):
    padded = ["BEGIN"] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class ReferenceKneserNey:
    """Dictionary-based modified Kneser-Ney model that follows the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = {}
        self.totals = Counter()
        self.reserved = defaultdict(float)
        ngram_counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for _ in range(order):
            counts_of_counts = Counter(ngram_counts.values())
            discounts = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in ngram_counts.items():
                self.counts[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += discounts[min(count, 3) - 1]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if not self.totals[ngram[:-1]]:
            return backoff_prob
        mass = self.counts.get(ngram, 0) + self.reserved[ngram[:-1]] * backoff_prob
        return mass / self.totals[ngram[:-1]]

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram))
            for ngram in extract_ngrams(text, self.order)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def test_query_matches_reference_model(spark, tmp_path, corpus_rows):
    rows = corpus_rows + make_edge_case_rows()
    held_out = {n: n is not None and crc32(str(n).encode()) % 5 == 1 for n, _ in rows}
    model = ReferenceKneserNey(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scored = [(doc_id, model.scores(text)) for doc_id, text in rows]
    expected = [
        (n, held_out[n], *s[:2], model.words.total(), *s[2:]) for n, s in scored
    ]
    assert_same_rows(
        queries.language_model_scores(spark, write_corpus(tmp_path, rows)), expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium_dir):
    held_out = (
        queries.language_model_scores(spark, medium_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharding_and_chunking_do_not_change_scores(
    spark, monkeypatch, corpus_rows, order
):
    monkeypatch.setattr(batches, "PIECE_BYTES", 10_000)
    train, test = corpus_rows[:40], corpus_rows[30:60]
    model = LanguageModel.train(
        make_documents_df(spark, train), order=order, shard_rows=1500
    )
    reference = ReferenceKneserNey([text for _, text in train], order)
    scored = model.with_scores(make_documents_df(spark, test)).drop("text")
    assert model.words.shards > 1
    assert_same_rows(
        scored, [(doc_id, *reference.scores(text)) for doc_id, text in test]
    )


def test_conditional_probabilities_sum_to_one(corpus_rows):
    model = ReferenceKneserNey([text for _, text in corpus_rows[:30]], 3)
    for context in [("BEGIN", "BEGIN"), ("of", "the"), ("never", "seen")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "UNSEEN"]
        )
        assert total == pytest.approx(1)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert estimate_discounts([100, 0, 20, 10]) == list(FALLBACK_DISCOUNTS)
    assert estimate_discounts([100, 1, 900, 10]) == list(FALLBACK_DISCOUNTS)


def test_saved_model_loads_and_is_not_overwritten(spark, tmp_path):
    rows = [(n, "the same few words") for n in range(9)]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    path = str(tmp_path / "a modèl")
    # Most of these shards stay empty.
    LanguageModel.train(docs, path, shard_rows=2)
    scored = LanguageModel.load(spark, path).with_scores(docs).first()
    reference = ReferenceKneserNey([text for _, text in rows], 3)
    assert scored.score == pytest.approx(reference.scores(rows[0][1])[3])
    assert scored["_scores"] == "theirs"
    with pytest.raises(FileExistsError):
        LanguageModel.train(docs, path)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored = LanguageModel.train(make_documents_df(spark, [])).with_scores(
        make_documents_df(spark, [(1, "a b")])
    )
    assert_same_rows(scored.drop("text"), [(1, 3, 0, 0.0, 0.0, 1.0)])


def test_remote_shards_are_downloaded_before_memory_mapping(tmp_path, monkeypatch):
    remote_fs = pafs.SubTreeFileSystem(str(tmp_path), pafs.LocalFileSystem())
    monkeypatch.setattr(
        ShardedHashTable, "_locate", lambda _, shard: (remote_fs, f"remote/{shard}")
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    table = ShardedHashTable("remote", 1, 1)
    hashes = np.array([2**63, 2**40, 2**50], np.uint64)
    for _attempt in range(2):
        table.write(0, hashes[:2], np.array([[7], [8]]), share_rows=True)
    assert table.reader()(hashes).tolist() == [[7], [8], [0]]


@pytest.mark.parametrize("cache_bytes, copies", [(0, 0), (1, 1), (2**20, 4)])
def test_stops_caching_shards_when_cache_is_full(
    tmp_path, monkeypatch, cache_bytes, copies
):
    remote_fs = pafs.SubTreeFileSystem(str(tmp_path), pafs.LocalFileSystem())
    monkeypatch.setattr(
        ShardedHashTable, "_locate", lambda _, shard: (remote_fs, f"remote/{shard}")
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    monkeypatch.setattr(hash_arrays, "CACHE_BYTES", cache_bytes)
    table = ShardedHashTable("remote", 4, 1)
    rows = np.arange(1, 101)[:, None]
    hashes = hash_arrays.hash_rows(rows)
    for shard in range(table.shards):
        in_shard = table.shard_of(hashes) == shard
        table.write(shard, hashes[in_shard], rows[in_shard], share_rows=False)

    lookup = table.reader()
    for _pass in range(2):
        assert np.array_equal(lookup(hashes), rows)
        assert len(list(tmp_path.glob("hash-arrays/*"))) == copies
