"""One-vs-rest logistic regression over licence families, using a paragraph's word n-grams.

The model has only a few thousand parameters, so it runs as a single column expression in the JVM.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditroll.frames import nested_literal
from creditroll.llm.expressions import let, ngrams, extract_words
from creditroll.llm.licence_grants import grant_pattern, normalize_statements


def word_ngrams(paragraph: Column) -> Column:
    """Return lowercase unigrams and bigrams, without punctuation and with "licence" as "license"."""
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return let(
        extract_words(normalized, r"[\p{L}\p{N}]+"),
        lambda words: F.concat(words, ngrams(words, 2)),
    )


def feature_indices(paragraph: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct `vocabulary` indices of the paragraph's n-grams."""
    # Spark map lookups are linear scans, so hash the vocabulary into many small maps.
    buckets: list[dict[str, int]] = [{} for _ in vocabulary]
    for index, ngram in enumerate(vocabulary):
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
    lookup_table = nested_literal(buckets, "array<map<string, int>>")

    def lookup_index(ngram: Column) -> Column:
        return lookup_table[(F.crc32(ngram.cast("binary")) % len(buckets)).cast("int")][
            ngram
        ]

    return F.array_distinct(
        F.array_compact(F.transform(word_ngrams(paragraph), lookup_index))
    )


@dataclass(frozen=True)
class LicenceModel:
    """Multi-label classifier that assigns licence families to paragraphs.

    `weights` has one row per vocabulary n-gram and one column per family. `wordings` holds, for
    each family, the feature indices of its standard texts that do not name the licence.
    Families are scored independently, so a paragraph can match several. No match means unknown.
    """

    families: Sequence[str]
    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    wordings: Sequence[Sequence[Sequence[int]]]

    def classify(self, paragraph: Column, min_probability: float) -> Column:
        """Return `(family, probability, template_match)` per family that reaches `min_probability`.

        `template_match` is 1 if the paragraph grants the licence by name. Otherwise it is the
        highest fraction of n-grams that the paragraph contains from any of the family's `wordings`.
        """

        def score_template_match(features: Column, family_index: Column) -> Column:
            overlap_ratios = F.transform(
                nested_literal(self.wordings, "array<array<array<int>>>")[family_index],
                lambda template: F.size(F.array_intersect(template, features))
                / F.size(template),
            )
            patterns = nested_literal(
                list(map(grant_pattern, self.families)), "array<string>"
            )
            is_granted = F.regexp_like(
                normalize_statements(paragraph), patterns[family_index]
            )
            return F.greatest(F.array_max(overlap_ratios), is_granted.cast("double"))

        def build_predictions(features: Column) -> Column:
            return F.transform(
                self._likely(features, min_probability),
                lambda candidate: F.struct(
                    nested_literal(self.families, "array<string>")[
                        candidate["number"]
                    ].alias("family"),
                    candidate["probability"].alias("probability"),
                    score_template_match(features, candidate["number"]).alias(
                        "template_match"
                    ),
                ),
            )

        return let(feature_indices(paragraph, self.vocabulary), build_predictions)

    def _likely(self, features: Column, min_probability: float) -> Column:
        weights = nested_literal(self.weights, "array<array<double>>")
        logits = F.aggregate(
            features,
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
        )

        def sigmoid(logit: Column) -> Column:
            return 1 / (1 + F.exp(-logit))

        def build_candidate(logit: Column, family_index: Column) -> Column:
            return F.struct(
                family_index.alias("number"), sigmoid(logit).alias("probability")
            )

        def select_candidates(family_logits: Column) -> Column:
            candidates = F.transform(family_logits, build_candidate)
            # Most paragraphs match no family, so short-circuit on the maximum logit.
            has_match = sigmoid(F.array_max(family_logits)) >= min_probability
            matches = F.filter(
                candidates,
                lambda candidate: candidate["probability"] >= min_probability,
            )
            return F.when(has_match, matches).otherwise(F.array())

        return let(logits, select_candidates)
