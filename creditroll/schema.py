"""Credit schemas. A credit is one person's role in one film, with denormalised film attributes."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Credit columns in file order. Each field's metadata holds its header in the CSV extract.
CREDIT_SCHEMA = StructType(
    [
        StructField("title", StringType(), metadata={"header": "Title"}),
        StructField(
            "release_year", IntegerType(), metadata={"header": "Year of Release"}
        ),
        StructField("rating", DoubleType(), metadata={"header": "Viewer Rating"}),
        StructField("runtime", DoubleType(), metadata={"header": "Runtime (Minutes)"}),
        StructField("genre", StringType(), metadata={"header": "Genres (1st)"}),
        StructField(
            "contains_genre", StringType(), metadata={"header": "Contains Genre?"}
        ),
        StructField("country", StringType(), metadata={"header": "Country"}),
        StructField("spoken_language", StringType(), metadata={"header": "Language"}),
        StructField(
            "company", StringType(), metadata={"header": "Production Companies (1st)"}
        ),
        StructField("person_name", StringType(), metadata={"header": "Person Name"}),
        StructField(
            "credit_role", StringType(), metadata={"header": "What did they do ?"}
        ),
    ]
)
CREDIT_COLUMNS = tuple(CREDIT_SCHEMA.names)

# `row_id` is a row's position in its extract: unique, non-null and ascending.
EXTRACT_SCHEMA = StructType([StructField("row_id", LongType()), *CREDIT_SCHEMA])

# The second extract, used to train the rating model. `title` is only needed to group folds by film.
TITLED_MODEL_EXTRACT_SCHEMA = StructType(
    [
        field
        for field in EXTRACT_SCHEMA
        if field.name not in ("runtime", "contains_genre")
    ]
)
MODEL_EXTRACT_SCHEMA = StructType(
    [f for f in TITLED_MODEL_EXTRACT_SCHEMA if f.name != "title"]
)

# Credits delivered after the extract. Messages with the same `feed_id` are duplicates.
FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("exported_at", TimestampNTZType()),
        *CREDIT_SCHEMA,
    ]
)

# Raw CSV, one row per record, ordered by `line_id`. The lowest `line_id` in a file is its header.
RECORD_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)
