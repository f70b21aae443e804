"""Common table expressions (CTEs) and SQL fragments shared across queries."""

from creditroll.schema import CREDIT_COLUMNS

CREDIT_COLUMNS_SQL = ", ".join(CREDIT_COLUMNS)

_NAN_TO_NULL_SQL = """REPLACE (
        if(isnan(rating), NULL, rating) AS rating, if(isnan(runtime), NULL, runtime) AS runtime)"""

CREDIT_ROWS_CTE = f"credit_rows AS (SELECT * {_NAN_TO_NULL_SQL} FROM credits)"

FEED_ROWS_CTE = f"feed_rows AS (SELECT DISTINCT * {_NAN_TO_NULL_SQL} FROM credit_feed)"

DISTINCT_CREDITS_CTE = f"""{CREDIT_ROWS_CTE},
    distinct_credits AS (
        SELECT min(row_id) AS row_id, {CREDIT_COLUMNS_SQL} FROM credit_rows GROUP BY ALL)"""

FIRST_ROW_PER_TITLE_SQL = (
    "QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_id) = 1"
)

FILMS_CTE = f"""{CREDIT_ROWS_CTE},
    films AS (SELECT * FROM credit_rows {FIRST_ROW_PER_TITLE_SQL})"""

# Sum scaled integers and divide once, so equal means produce identical doubles.
MEAN_RATING_SQL = (
    "(sum(round(rating * 1e6)::BIGINT)::DOUBLE / nullif(count(rating) * 1e6, 0))"
)

DECADE_LABEL_SQL = (
    "coalesce((floor(release_year / 10) * 10)::BIGINT::VARCHAR, 'NA') || 's'"
)


def average_rank_sql(partition_by: str, score_col: str) -> str:
    """Build SQL for a descending rank that assigns tied rows the mean of their positions."""
    return f"""(rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col} DESC)
        + (count(*) OVER (PARTITION BY {partition_by}, {score_col}) - 1) / 2)::DOUBLE"""


def lump_categories_sql(column: str, table: str, top_n: int) -> str:
    """Build SQL that keeps the `top_n` most frequent values in `table` and maps the rest to `Other`."""
    return f"""CASE WHEN {column} IN (
        SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {top_n}) THEN {column} ELSE 'Other' END"""


def sanitise_name_sql(name_expr: str) -> str:
    """Build SQL that prefixes a name with `X` if needed and replaces invalid characters with dots."""
    return rf"""regexp_replace(
        CASE WHEN regexp_matches({name_expr}, '^(\pL|\.([^0-9]|$))') THEN '' ELSE 'X' END || {name_expr},
        '[^\pL0-9._]', '.', 'g')"""


def suffix_duplicates_sql(name_expr: str, partition_by: str, order_by: str) -> str:
    """Build SQL that appends `.1`, `.2`, etc. to each name after the first in a partition."""
    return f"""{name_expr} || coalesce(
        '.' || nullif(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1, 0), '')"""


# Requires a CTE named `films`.
TOP_GENRES_CTE = f"""genre_means AS (
        SELECT release_year, genre, {MEAN_RATING_SQL} AS avg_score FROM films
        WHERE rating IS NOT NULL AND genre IS NOT NULL AND release_year > 1904 GROUP BY 1, 2),
    top_genres AS (
        SELECT *, {average_rank_sql("release_year", "avg_score")} AS genre_rank
        FROM genre_means QUALIFY genre_rank < 4)"""
