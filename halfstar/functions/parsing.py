"""Parse `user::movie::rating::seconds` and `movie::title::genres` lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"
RATING_FIELDS = 4
MOVIE_FIELDS = 3

# Accepted formats for ids, ratings and timestamps. Leading and trailing spaces are allowed.
ID_PATTERN = "[0-9]{1,18}"
RATING_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
SECONDS_PATTERN = "[0-9]{1,10}"


def rejection_reason(line_col: str = "line") -> Column:
    """Return the reason a rating line is rejected, or null if it can be loaded.

    A malformed rating or timestamp does not reject the line; that field is loaded as null.
    """
    id_field_pattern = f" *{ID_PATTERN} *{SEPARATOR}"
    n_fields = F.array_size(F.split(line_col, SEPARATOR, RATING_FIELDS + 1))
    return (
        F.when(n_fields != RATING_FIELDS, "field_count")
        .when(
            F.regexp_like(line_col, F.lit(f"^{id_field_pattern}{id_field_pattern}")),
            None,
        )
        .when(F.regexp_like(line_col, F.lit(f"^{id_field_pattern}")), "movie_id")
        .otherwise("user_id")
    )


def rating_fields(line_col: str = "line") -> list[Column]:
    """Parse a rating line into four typed columns; malformed fields become null."""
    fields = F.split(line_col, SEPARATOR, RATING_FIELDS)
    return [
        _parse_number(F.get(fields, 0), ID_PATTERN, "bigint").alias("user_id"),
        _parse_number(F.get(fields, 1), ID_PATTERN, "bigint").alias("movie_id"),
        _parse_number(F.get(fields, 2), RATING_PATTERN, "double").alias("rating"),
        _parse_number(F.get(fields, 3), SECONDS_PATTERN, "bigint").alias("rated_at"),
    ]


def movie_fields(line_col: str = "line") -> list[Column]:
    """Parse a movie line into three columns. The last gets the remainder; missing text is empty."""
    fields = F.split(line_col, SEPARATOR, MOVIE_FIELDS)
    return [
        _parse_number(F.get(fields, 0), ID_PATTERN, "bigint").alias("movie_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    ]


def _parse_number(field: Column, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(field, rf"^ *({pattern}) *\z", 1).try_cast(data_type)
