"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

from creditroll.frames import create_local_df

SYLLABLES = "an ber ca di el fo gu hi jo ka lu mi né or pü qui ra st th ve wh".split()

# Names that operators use for their output or intermediate columns.
CLASHING_NAMES = (
    "_document _found _measures _notices _rejected_by _scores _spans bucket content document "
    "fingerprint first item_id key length licences n_bytes n_tokens n_words node place position "
    "rejected_by repeated_spans root row row_hash score shard size slot spans start text_hash "
    "token_ids unit version words odd.name _coded border code error is_old lane pieces segment "
    "serial tokens weight"
).split()


def generate_text(seed, num_words=120):
    """Generate sentences and lines of synthetic words. Different seeds share no passage."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(random_word() + sep for sep in separators).strip().capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "Two WORDS",
    "ÀÉÎ ΣΟΦΟΣ İstanbul é ǅ ß 漢字かな 🙂👍🏽  no break\x1c\x85 \x00 nul \U0010fffd",
    "It's   spaced\n\n\n out ,  isn't it ?  '' 'll 12345 ▁mark <s> </s> <unk> <0x41>",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    " " * 700 + "x" + "ab" * 900,
    "tick tock " * 400,
    generate_text("long", 30_000),
]


def make_edge_case_rows():
    """Return the edge-case texts, duplicate rows, and rows with duplicate, null or extreme IDs."""
    shared_text = generate_text("shared")
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, shared_text),
        (100, shared_text),
        (101, generate_text("first under one id") + " " + shared_text),
        (101, generate_text("second under one id")),
        (None, shared_text),
        (None, generate_text("no id")),
        (None, None),
        (-(2**63), generate_text("least")),
        (2**63 - 1, generate_text("least")),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})
