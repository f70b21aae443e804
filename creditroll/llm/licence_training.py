"""Train the licence classifier on standard notices and negative examples sampled from a corpus."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.functions.randomness import uniform
from creditroll.llm import licence_templates as material
from creditroll.llm.expressions import text_or_empty
from creditroll.llm.licence_model import LicenceModel, feature_indices, word_ngrams
from creditroll.llm.licences import (
    MIN_TEMPLATE_MATCH,
    PARAGRAPH_BREAK,
    split_paragraphs,
)
from creditroll.operators.design import sparse_vector
from creditroll.scratch import write_scratch

# Training set size limits: sampled corpus paragraphs, and synthetic notices per family.
SAMPLE_PARAGRAPHS = 1000
NOTICES_PER_FAMILY = 150

# Hold out every Nth corpus paragraph for calibration, in addition to the held-out templates.
_HELD_OUT_EVERY = 4


class _Example(NamedTuple):
    text: str
    families: list[str]
    held_out: bool


def train_licence_model(
    docs: DataFrame,
    text_col: str = "text",
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    paragraph_break: str = PARAGRAPH_BREAK,
    seed: int = 0,
) -> LicenceModel:
    """Fit and calibrate the classifier. The result is deterministic given the texts and seed.

    Synthetic notices are generated from `licence_templates`: single and dual grants, some with a
    word dropped or mixed with ordinary prose. Negative examples (the unknown class) are mentions
    and negations of the same names, unsupported licences, and up to `sample_paragraphs` paragraphs
    of `docs`, of any length, that match no template. `docs` may be empty. Probabilities are
    calibrated on held-out examples.
    """
    spark = docs.sparkSession
    rng = random.Random(seed)
    examples = list(_generate_examples(rng))
    templates = [text for texts in material.TEMPLATES.values() for text in texts]
    ngrams_by_text = _collect_ngrams(
        spark, templates + [example.text for example in examples]
    )
    vocabulary = sorted(set().union(*ngrams_by_text.values()))
    index_by_ngram = {ngram: index for index, ngram in enumerate(vocabulary)}
    features_by_text = {
        text: {index_by_ngram[ngram] for ngram in ngrams}
        for text, ngrams in ngrams_by_text.items()
    }

    sample = _sample_paragraph_features(
        docs,
        text_or_empty(text_col),
        sample_paragraphs,
        paragraph_break,
        seed,
        vocabulary,
    )
    negatives = [
        features
        for features in sample
        if all(
            len(features_by_text[t] & features)
            < MIN_TEMPLATE_MATCH * len(features_by_text[t])
            for t in templates
        )
    ]
    rows = [(features_by_text[text], *rest) for text, *rest in examples]
    rows += [
        (features | rng.choice(negatives), *rest)
        for features, *rest in rows[::3]
        if negatives
    ]
    rows += [
        (features, [], index % _HELD_OUT_EVERY == 0)
        for index, features in enumerate(negatives)
    ]
    *weights, intercepts = _fit(spark, rows, len(vocabulary)).round(3).tolist()
    template_features = [
        [
            sorted(features_by_text[text])
            for text in material.TEXTS_WITHOUT_LICENCE_NAME.get(family, [])
        ]
        for family in material.FAMILIES
    ]
    return LicenceModel(
        material.FAMILIES, vocabulary, weights, intercepts, template_features
    )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and the shift for class 0 that minimize cross-entropy.

    As in Platt scaling, targets are smoothed to (n + 1) / (n + 2) for a class with n examples.
    """
    confidence = 1 - 1 / (np.bincount(labels)[labels, None] + 2)
    is_label = labels[:, None] == np.arange(logits.shape[1])
    targets = np.where(is_label, confidence, (1 - confidence) / (logits.shape[1] - 1))

    def loss(params: tuple[float, float]) -> float:
        adjusted = logits * params[0]
        adjusted[:, 0] += params[1]
        return -(
            targets * (adjusted - np.logaddexp.reduce(adjusted, axis=1, keepdims=True))
        ).sum()

    return min(product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss)


def _fit(spark: SparkSession, rows: Sequence[tuple], vocab_size: int) -> np.ndarray:
    """Fit calibrated weights from `(features, families, held_out)` rows.

    Returns one column per family, with the intercepts in the last row. Each family uses a disjoint
    range of feature indices, so a single binary regression fits all families independently.
    """
    width = vocab_size + 1
    n_families = len(material.FAMILIES)
    features = [[*sorted(indices), vocab_size] for indices, _, _ in rows]
    labels = np.array(
        [
            [family in families for family in material.FAMILIES]
            for _, families, _ in rows
        ],
        int,
    )
    held_out = np.array([row[2] for row in rows])

    train_rows = [(features[i], labels[i].tolist()) for i in np.flatnonzero(~held_out)]
    train_df = create_local_df(
        spark, train_rows, "numbers array<int>, labels array<int>"
    ).coalesce(1)
    exploded_df = train_df.select(
        "numbers", F.posexplode("labels").alias("family", "label")
    )
    vector_indices = F.transform(
        "numbers", lambda index: F.col("family") * width + index
    )
    ones = F.array_repeat(F.lit(1), F.size("numbers"))
    vector = sparse_vector(n_families * width, vector_indices, ones)
    model = LogisticRegression(
        regParam=3e-6, standardization=False, fitIntercept=False, maxIter=40
    ).fit(
        write_scratch(exploded_df.select("label", vector.alias("features"))).coalesce(1)
    )

    weights = model.coefficients.toArray().reshape(n_families, width).T
    logits = np.ravel(
        [weights[features[i]].sum(axis=0) for i in np.flatnonzero(held_out)]
    )
    scale, shift = calibrate(
        np.stack([0 * logits, logits], axis=1), labels[held_out].ravel()
    )
    return scale * weights - shift * (np.arange(width) == vocab_size)[:, None]


def _generate_examples(rng: random.Random) -> Iterator[_Example]:
    """Generate labelled examples. Families share templates, so only the name distinguishes them."""

    def fill_template(templates: list[str], *families: str) -> _Example:
        names = [
            rng.choice(_weighted_names(family)) + rng.choice(material.VERSIONS)
            for family in families
        ]
        granted = (
            []
            if templates
            in (material.MENTION_TEMPLATES, material.HELD_OUT_MENTION_TEMPLATES)
            else list(families)
        )
        held_out = templates in (
            material.HELD_OUT_GRANT_TEMPLATES,
            material.HELD_OUT_MENTION_TEMPLATES,
        )
        return _Example(rng.choice(templates).format(*names), granted, held_out)

    def augment_text(texts: Sequence[str], families: list[str]) -> _Example:
        words = rng.choice(texts).split()
        if len(words) > 10 and rng.random() < 0.5:
            del words[rng.randrange(len(words) // 2)]
        prefix = rng.choice(["", "Copyright (c) the authors. "])
        return _Example(prefix + " ".join(words), families, held_out=False)

    for family, _ in product(material.FAMILIES, range(NOTICES_PER_FAMILY // 10)):
        if family in material.STANDARD_TEXTS:
            yield from (
                augment_text(material.STANDARD_TEXTS[family], [family])
                for _ in range(3)
            )
        if family in material.NAMES:
            yield from (
                fill_template(material.GRANT_TEMPLATES, family) for _ in range(6)
            )
            yield fill_template(
                material.DUAL_GRANT_TEMPLATES, family, rng.choice([*material.NAMES])
            )
            yield fill_template(material.MENTION_TEMPLATES, family)
            yield fill_template(material.HELD_OUT_GRANT_TEMPLATES, family)
            if rng.random() < 1 / 6:
                yield fill_template(material.HELD_OUT_MENTION_TEMPLATES, family)
        yield fill_template(material.GRANT_TEMPLATES, material.UNKNOWN)
        yield augment_text(["", *material.HARD_NEGATIVES], [])


def _weighted_names(family: str) -> list[str]:
    """Return the family's names, repeating the first (canonical) one to fill half the list."""
    if family == material.UNKNOWN:
        return material.OTHER_NAMES
    canonical, *aliases = material.NAMES[family] + material.SHORT_NAMES.get(family, [])
    return [canonical] * len(aliases) + aliases


def _sample_paragraph_features(
    docs: DataFrame,
    text: Column,
    sample_size: int,
    paragraph_break: str,
    seed: int,
    vocabulary: Sequence[str],
) -> list[set[int]]:
    """Return features for up to `sample_size` paragraphs, hash-sampled from about as many docs."""
    sampled_df = docs.filter(
        uniform(F.xxhash64(F.lit(seed), text)) <= sample_size / max(docs.count(), 1)
    )
    paragraphs_df = sampled_df.select(
        F.explode(split_paragraphs(text, paragraph_break)).alias("text")
    )
    sort_key = F.xxhash64(F.lit(seed), "text")
    features = feature_indices(F.col("text"), vocabulary)
    features_df = paragraphs_df.select(sort_key.alias("key"), features).distinct()
    return [
        set(indices)
        for _, indices in features_df.orderBy("key").limit(sample_size).collect()
    ]


def _collect_ngrams(spark: SparkSession, texts: Sequence[str]) -> dict[str, set[str]]:
    """Collect each text's n-grams with the same expression used at inference time."""
    texts_df = create_local_df(spark, zip(set(texts)), "text string")
    rows = texts_df.select("text", word_ngrams(F.col("text"))).collect()
    return {text: set(ngrams) for text, ngrams in rows}
