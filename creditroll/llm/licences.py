"""Detect licence notices in each paragraph of a document. Runs in the JVM without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import unique_column_name
from creditroll.llm.expressions import WORD_PATTERN, text_or_empty
from creditroll.llm.licence_model import LicenceModel

# Matches a blank line, even in a comment block, or a newline after sentence-ending punctuation.
# Other newlines are treated as line wrapping and do not split the paragraph.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n|(?<=[.!?]\r?\n))"

# Any other family takes precedence: rights are reserved by default, and licence grants often start
# with "All rights reserved".
PROPRIETARY = "proprietary"

MIN_PROBABILITY = 0.5
MIN_TEMPLATE_MATCH = 0.8


def split_paragraphs(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Split text into paragraphs, dropping those that contain no words."""
    return F.filter(
        F.split(text, paragraph_break), lambda paragraph: paragraph.rlike(WORD_PATTERN)
    )


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
    min_template_match: float = MIN_TEMPLATE_MATCH,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Classify every paragraph of each document and add `licence_notices` and `licences` columns.

    `licence_notices` holds a `(paragraph, family, probability, template_match, confirmed)` struct
    for each paragraph (zero-indexed) and family predicted with at least `min_probability`. A notice
    is confirmed if the paragraph also grants that licence by name or contains at least
    `min_template_match` of its standard text. `licences` holds the sorted confirmed families, and
    includes `proprietary` only if no other family is confirmed.

    Existing columns with these names are overwritten. Null or empty text yields two empty arrays,
    duplicate rows yield identical results, and an empty DataFrame stays empty. Peak memory per task
    is up to about 60 times the byte size of its longest paragraph.
    """

    def detect_notices(paragraph: Column, paragraph_index: Column) -> Column:
        def build_notice(prediction: Column) -> Column:
            return F.struct(
                paragraph_index.alias("paragraph"),
                *[
                    prediction[field].alias(field)
                    for field in ("family", "probability", "template_match")
                ],
                (prediction["template_match"] >= min_template_match).alias("confirmed"),
            )

        return F.transform(model.classify(paragraph, min_probability), build_notice)

    notices = F.flatten(
        F.transform(
            split_paragraphs(text_or_empty(text_col), paragraph_break), detect_notices
        )
    )
    temp_col = unique_column_name(docs, "_notices")
    confirmed = F.filter(F.col(temp_col), lambda notice: notice["confirmed"])["family"]
    families = F.sort_array(F.array_distinct(confirmed))
    licences = F.when(
        F.size(families) > 1, F.array_remove(families, PROPRIETARY)
    ).otherwise(families)
    columns = {"licence_notices": F.col(temp_col), "licences": licences}
    return docs.withColumn(temp_col, notices).withColumns(columns).drop(temp_col)
