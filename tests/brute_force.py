"""Single-machine reference implementations used to verify the distributed models."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tests.checks import query_pandas

KEYS = ("movie_id", "user_id", "movie_age", "genre")
MISSING = "<missing>"


def read_usable_ratings(data_dir: str, table: str) -> pd.DataFrame:
    """Read the rows of a table whose rating is in the valid range."""
    return query_pandas(data_dir, f"FROM {table} WHERE rating BETWEEN 0.5 AND 5")


def read_expanded_ratings(data_dir: str, table: str) -> pd.DataFrame:
    """Read valid ratings, join them to movies and explode by genre."""
    return expand(
        read_usable_ratings(data_dir, f"{table} LEFT JOIN movies USING (movie_id)")
    )


def expand(enriched_df: pd.DataFrame) -> pd.DataFrame:
    """Explode ratings by genre, adding review year, movie age and genre as strings.

    The index identifies the original rating.
    """
    release_year = enriched_df["title"].str.extract(r"\(([0-9]{4})\)")[0].astype(float)
    timestamps = enriched_df["rated_at"].astype(float)
    review_year = (
        timestamps.fillna(0)
        .to_numpy("int64")
        .astype("M8[s]")
        .astype("M8[Y]")
        .astype(int)
        + 1970
    )
    age = (
        (review_year - release_year)
        .where(timestamps.notna())
        .clip(lower=0)
        .astype("Int64")
    )
    return enriched_df.assign(
        review_year=np.where(timestamps.notna(), review_year.astype(str), MISSING),
        movie_age=age.astype("string").fillna(MISSING),
        genre=enriched_df["genres"].fillna(MISSING).str.split("|"),
    ).explode("genre")


def predict(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    lambdas: Sequence[float],
    unseen: float = np.nan,
) -> np.ndarray:
    """Sequentially fit one effect per lambda and return predictions for `test_df`."""
    mean = train_df["rating"].mean()
    residual = train_df["rating"].to_numpy() - mean
    prediction = np.full(len(test_df), mean)
    for key, lam in zip(KEYS, lambdas, strict=False):
        groups = pd.Series(residual).groupby(train_df[key].to_numpy())
        effect = groups.sum() / (groups.size() + lam)
        residual = residual - train_df[key].map(effect).to_numpy(float)
        prediction += test_df[key].map(effect).fillna(unseen).to_numpy(float)
    return prediction


def score(
    train_df: pd.DataFrame, test_df: pd.DataFrame, lambdas: Sequence[float]
) -> tuple:
    """Return the number of scored rows in `test_df` and their RMSE."""
    errors = test_df["rating"].to_numpy() - predict(train_df, test_df, lambdas)
    n_scored = int(np.count_nonzero(~np.isnan(errors)))
    return n_scored, root_mean_square(errors) if n_scored else None


def root_mean_square(errors: Sequence[float]) -> float:
    """Return the root mean square of `errors`, ignoring NaNs."""
    return float(np.sqrt(np.nanmean(np.square(errors))))
