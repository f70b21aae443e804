import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditroll.llm import queries
from creditroll.llm.licence_training import calibrate, train_licence_model
from creditroll.llm.licences import with_licences
from tests.llm.checks import assert_plan_lacks, assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic test sentences. None of them appears in the training data.
HELD_OUT = {
    "Our code is open source under the MIT licence, see the notes.": "MIT",
    "You may reuse these files in accordance with the Apache License 2.0": "Apache",
    "The tool comes under the GNU General Public License, either version 2 or later.": "GPL",
    "Covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is published under the GNU Affero General Public License.": "AGPL",
    "License: BSD-3-Clause": "BSD",
    "Sources are subject to the Mozilla Public License 1.1.": "MPL",
    "Provided under the ISC license.": "ISC",
    "Photo by a reader, CC BY 2.0.": "CC-BY",
    "Content may be shared under CC BY-SA 2.5.": "CC-BY-SA",
    "Slides: Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "CC-BY-NC",
    "This essay is offered as CC BY-ND 4.0.": "CC-BY-ND",
    "The data are released as CC0 1.0 Universal.": "public-domain",
    "© 2019 Example Press. All Rights Reserved.": "proprietary",
    "Copyright 2020 Example. All rights reserved. Released under the MIT License.": "MIT",
    "Licensed under the Example Community License.": None,
    "She studied at MIT and lost her fishing license.": None,
    "The Apache helicopter was shown to the general public.": None,
    "We reserved all the tables on the right.": None,
    "The logo is not licensed under the MIT License.": None,
    "I like the Apache License more than my colleagues do.": None,
    "It was formerly distributed under the GNU GPL, but now comes under the ISC License.": "ISC",
    "You may use it under the MIT License or the Apache License.": "Apache MIT",
    "Parts are covered by the\n * Mozilla Public\n * License.": "MPL",
}

STATED_FAMILIES = {
    "All rights reserved.": "proprietary",
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
}


@pytest.fixture(scope="module")
def model(spark, corpus_rows):
    return train_licence_model(make_documents_df(spark, corpus_rows))


def test_classifies_held_out_sentences(spark, model):
    scanned = with_licences(make_documents_df(spark, enumerate(HELD_OUT)), model)
    expected = [(text, (family or "").split()) for text, family in HELD_OUT.items()]
    assert_rows(scanned.select("text", "licences"), expected)


def test_query_detects_corpus_notices_without_false_positives(spark, medium_dir):
    expected = [
        (
            doc["doc_id"],
            ",".join(sorted(f for s, f in STATED_FAMILIES.items() if s in doc["text"])),
        )
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    scanned = queries.licence_scan(spark, medium_dir)
    assert sum(bool(families) for _, families in expected) > 10
    assert_rows(scanned.select("doc_id", "licences"), expected)
    assert_plan_lacks(scanned, "Python|Arrow|Join")


def test_notices_have_paragraph_index_and_are_confirmed_only_by_template_match(
    spark, model
):
    fragment = (
        "Redistribution and use in source and binary forms are permitted provided that"
    )
    first_paragraph = f"{generate_text(1, 9)} Released under the MIT License."
    text = f"{first_paragraph}\n\nplain.\n{fragment}\n\nAll rights reserved"
    (row,) = with_licences(make_documents_df(spark, [(1, text)]), model).collect()
    actual = [
        (notice.paragraph, notice.family, notice.confirmed)
        for notice in row.licence_notices
    ]
    assert actual == [(0, "MIT", True), (2, "BSD", False), (3, "proprietary", True)]
    assert row.licences == ["MIT"]


def test_classifies_full_licence_texts_ignoring_cited_licences(spark, model):
    overrides = {"Artistic": [], "GFDL": [], "CC0": ["public-domain"]}
    files = sorted(Path("/usr/share/common-licenses").glob("*"))
    if not files:
        pytest.skip("This system ships no licence texts")
    scanned = with_licences(
        make_documents_df(spark, enumerate(map(Path.read_text, files))), model
    )
    actual = {files[row.doc_id].name: row.licences for row in scanned.collect()}
    stems = {name: name.split("-")[0] for name in actual}
    assert actual == {name: overrides.get(stem, [stem]) for name, stem in stems.items()}


def test_probabilities_match_numpy_reference(spark, model):
    scanned = with_licences(
        make_documents_df(spark, enumerate(HELD_OUT)), model, min_probability=0
    )
    for row in scanned.collect():
        words = re.findall(r"\w+", row.text.lower().replace("licence", "license"))
        features = np.isin(model.vocabulary, [*words, *map(" ".join, pairwise(words))])
        expected = 1 / (
            1 + np.exp(-(features @ np.array(model.weights) + model.intercepts))
        )
        assert [notice.family for notice in row.licence_notices] == model.families
        assert [notice.probability for notice in row.licence_notices] == pytest.approx(
            expected
        )


def test_edge_case_rows_have_no_licences_and_preserve_input_columns(spark):
    rows = [*make_edge_case_rows(), (7, generate_text(7, 20_000) + ".\nMIT License")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    scanned = with_licences(docs, train_licence_model(docs))
    expected = [
        *((doc_id, [], "theirs") for doc_id, _ in rows[:-1]),
        (7, ["MIT"], "theirs"),
    ]
    assert_rows(scanned.select("doc_id", "licences", "_notices"), expected)


def test_training_is_independent_of_row_order_and_partitioning(
    spark, model, corpus_rows
):
    assert train_licence_model(make_documents_df(spark, corpus_rows[::-1], 7)) == model


def test_calibration_reduces_overconfidence():
    labels = np.array([0] * 90 + [1] * 10 + [1] * 90 + [0] * 10)
    scale, shift = calibrate(np.repeat([[8.0, 0.0], [0.0, 8.0]], 100, axis=0), labels)
    assert 1 / (1 + np.exp(-8 * scale)) == pytest.approx(0.9, abs=0.03)
    assert shift == 0
