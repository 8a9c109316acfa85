"""The rating scale and features derived from timestamps, titles and genre lists.

Arguments are column names. Dates are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
MIDDLE_RATING = (MIN_RATING + MAX_RATING) / 2
SECONDS_PER_DAY = 86_400

# The number of rows a rating produces when exploded by genre. Using it as a weight gives the same
# sums as exploding, with less than half the rows.
GENRE_WEIGHT = "coalesce(array_size(genre_list), 1)"


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check whether a rating is within the valid range; false for NaN and null for null."""
    return F.expr(f"{rating_col} >= {MIN_RATING}D AND {rating_col} <= {MAX_RATING}D")


def clip_to_scale(prediction_col: str) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    clipped = f"least(greatest({prediction_col}, {MIN_RATING}D), {MAX_RATING}D)"
    return F.expr(f"nvl2({prediction_col}, {clipped}, NULL)")


def review_date(timestamp_col: str = "rated_at") -> Column:
    """Convert a Unix timestamp in seconds to a date."""
    return F.expr(
        f"date_from_unix_date(int(floor({timestamp_col} / {SECONDS_PER_DAY})))"
    )


def review_year(timestamp_col: str = "rated_at") -> Column:
    """Return the calendar year of a Unix timestamp in seconds."""
    return F.year(review_date(timestamp_col))


def review_week(timestamp_col: str = "rated_at") -> Column:
    """Truncate a Unix timestamp in seconds to the Monday that starts its week."""
    return F.trunc(review_date(timestamp_col), "week")


def release_year(title_col: str = "title") -> Column:
    """Extract the first `(YYYY)` year from a title (ASCII digits only), or null if absent."""
    return F.regexp_extract(title_col, r"\(([0-9]{4})\)", 1).try_cast("int")


def floor_at_zero(value_col: str) -> Column:
    """Replace negative values with zero. Unlike `greatest`, this preserves nulls."""
    return F.expr(f"if({value_col} < 0, 0, {value_col})")


def genre_tokens(genres_col: str = "genres") -> Column:
    """Split a pipe-delimited genre list verbatim, keeping empty and duplicate tokens."""
    return F.split(genres_col, r"\|", -1)
