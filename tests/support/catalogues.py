"""Small test catalogues. All names, texts and data quality issues are synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditroll.schema import CREDIT_SCHEMA, EXTRACT_SCHEMA, FEED_SCHEMA, RECORD_SCHEMA

HEADER = ",".join(field.metadata["header"] for field in CREDIT_SCHEMA)
FIRST_DAY = datetime.datetime(2023, 1, 1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "na",
    '"',
    'say "when", then',
    " padded\t",
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "#comment",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f3ac",
    "long " * 2000,
]


def credit(row_id, **values):
    """Build a fully populated director credit, overriding the defaults with `values`."""
    return {
        "row_id": row_id,
        "title": f"Film {row_id}",
        "release_year": 2000,
        "rating": 6.0,
        "runtime": 90.0,
        "genre": "Drama",
        "contains_genre": "Y",
        "country": "Aland",
        "spoken_language": "Alandic",
        "company": "Studio",
        "person_name": "Pat",
        "credit_role": "director",
        **values,
    }


def make_feed_message(feed_id, received_day, exported_day=0, **values):
    """Build a feed message. Days are offsets from `FIRST_DAY` and may be fractional."""
    row = credit(feed_id, **values)
    exported_at = (
        None if exported_day is None else FIRST_DAY + datetime.timedelta(exported_day)
    )
    return {
        "feed_id": row.pop("row_id"),
        "received_at": FIRST_DAY + datetime.timedelta(received_day),
        "exported_at": exported_at,
        **row,
    }


def records(**lines_by_file):
    """Build raw records with non-contiguous IDs from lists of lines keyed by file name."""
    file_lines = [
        (name, text) for name, lines in lines_by_file.items() for text in lines
    ]
    return [
        {"line_id": 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(file_lines, start=1)
    ]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=EXTRACT_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_dir(
    data_dir, credits=(), model_credits=(), extract_lines=(), credit_feed=()
):
    """Write the four input tables to `data_dir` as Parquet and return its path."""
    model_table = make_arrow_table(model_credits, EXTRACT_SCHEMA)
    tables = {
        "credits": make_arrow_table(credits, EXTRACT_SCHEMA),
        "model_credits": model_table.drop_columns(["runtime", "contains_genre"]),
        "extract_lines": make_arrow_table(extract_lines, RECORD_SCHEMA),
        "credit_feed": make_arrow_table(credit_feed, FEED_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_edge_case_values(rng):
    """Sample credit fields with low cardinality (many ties) and a third of rows on one title."""
    choice = rng.choice
    return {
        "title": choice(
            [
                "Untitled",
                choice([*EDGE_CASE_TEXTS, "Film 1"]),
                f"Film {rng.randrange(3000)}",
            ]
        ),
        "release_year": choice(
            [None, -5, 999, 1904, 1905, 1969, 1970, *range(2014, 2022)]
        ),
        "rating": choice(
            [None, math.nan, 0.0, 0.1, 0.2, 0.3, 5.6, 5.65, 7.25, 7.25, 7.25]
        ),
        "runtime": choice([None, math.nan, 0.5, 90.0, 95.25, 120.0, 499.9, 500.0]),
        "genre": choice(
            ["Drama", "Crime", choice([None, "", "Other", "drama", "Sci-Fi", "Sci Fi"])]
        ),
        "contains_genre": choice([None, "", "Y"]),
        "country": choice(["Other", "A land", "A-land", choice(EDGE_CASE_TEXTS[:-1])]),
        "spoken_language": choice([None, *["None"] * 9]),
        "company": choice([None, "Other", "Studio", f"Studio {rng.randrange(14)}"]),
        "person_name": choice(
            [choice([None, "O'Pat"]), "O Pat", f"Person {rng.randrange(40)}"]
        ),
        "credit_role": choice([None, "Director", "actor", *["director"] * 7]),
    }


EDGE_CASE_FILES = {
    "flawed.csv": [
        HEADER,
        'A,1999,7.5,95,Drama,Y,Aland,None,"Studio, ""Big""",Pat,director',
        '" B\n2 ", +07 ,.5,1e2,NA,"","NA",N/A,na,back\\,\t',
        "C,199?,7;5,95 min,,,,,,,",
        "D,2147483648,NaN,Inf,,,,,,,",
        "E,-2147483648,1e999,7d,,,,,,,",
        'F,1999.0,"7,5","5\n",,,,,,,',
        "",
        " ",
        "short,x",
        "long,1,2.,3,4,5,6,7,8,9,10,11,12",
        '"' + 'quoted "" ' * 5000 + '",1,2,3,4,5,6,7,8,9,10',
        HEADER,
    ],
    "quoted.csv": [
        ",".join(f'" {name}"' for name in HEADER.split(",")),
        "G,2000,1,2,,,,,,,",
    ],
    "header_only.csv": [HEADER],
    "reordered.csv": [",".join(reversed(HEADER.split(","))), "not,checked"],
    "other.csv": [
        ',"",NA,1st,_x,.5,.a,.,a b,a-b,a b,Länge,\U0001f3ac',
        "T,1,x,1,,true,1e3,NaN",
        "false,-2.5,y,T,,yes,+.5,1,,,,,,surplus",
    ],
    "blank.csv": ["", "1"],
}


def make_edge_case_catalogue():
    """Build catalogue tables with many nulls, NaNs, ties, duplicates and edge-case strings."""
    rng = random.Random(7)
    values = [_random_edge_case_values(rng) for _ in range(2500)]
    values += rng.choices(values, k=200) + [values[0]] * 100
    ids = rng.sample(range(-1000, 2**40), len(values))
    credits = [credit(row_id, **row) for row_id, row in zip(ids, values, strict=True)]

    payloads = rng.choices(values, k=100) + [
        _random_edge_case_values(rng) for _ in range(500)
    ]
    payloads += rng.choices(payloads, k=100)
    feed = [
        make_feed_message(
            feed_id, rng.randrange(20) / 4, rng.choice([None, 0, 0.5, 1, 9]), **row
        )
        for feed_id, row in enumerate(payloads)
    ]
    lines = records(**EDGE_CASE_FILES)
    rng.shuffle(lines)
    return {
        "credits": credits,
        "model_credits": [
            credit(row_id, **_random_edge_case_values(rng)) for row_id in range(700)
        ],
        "extract_lines": lines,
        "credit_feed": feed + rng.choices(feed, k=50),
    }
