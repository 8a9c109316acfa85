"""Exact map-side search for the top-k unseen movies of a large number of users.

Each task that reads user histories scans the stored movies in tiers, highest score potential first,
and maintains a top-k per user. For each tier, users are recursively bisected by their factors and
score threshold. Each half prunes the movies that cannot exceed the threshold anywhere in its
bounding box, so only small groups of similar users score the remaining candidates. Tasks read the
movie files directly, so the search needs no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.operators.matrices import concat_ranges, find_run_starts, to_matrix
from halfstar.operators.runs import Runs
from halfstar.sources.scratch import open_parquet, write_scratch_table

FIRST_TIER_SIZE = 256
MAX_MOVIES_PER_TIER = 2**19
TIER_GROWTH_FACTOR = 16
USERS_PER_GROUP = 256
SCORES_PER_STEP = 2**18
# Tolerance for floating-point error in the pruning bound.
SCORE_TOLERANCE = 1e-9


def scan_top_k_movies(
    users: Lookup, movies: Lookup, seen: Runs, k: int, without: Sequence[int]
) -> DataFrame:
    """Return the top `k` unseen movies per user in `seen`, except the oversized users in `without`.

    Both lookups hold a vector of the bias followed by the factors. The result has `user_id`,
    `movie_id`, `score`, `position` and the user's `bias`, which is not included in `score`.
    """
    score_potential = F.expr(
        "vector[0] + sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    )
    ranked = write_scratch_table(
        movies.rows.toDF("movie_id", "vector").orderBy(score_potential.desc())
    )
    movie_files = sorted(ranked.inputFiles())
    user_table = users.side_table
    first_tier_size = FIRST_TIER_SIZE
    group_size = USERS_PER_GROUP

    def search_run(run: pa.Table) -> Iterator[pa.RecordBatch]:
        user_ids = run["user_id"].to_numpy()
        starts = find_run_starts(user_ids)
        matched_indices, user_columns = user_table.fetch(user_ids[starts])
        if not len(matched_indices):
            return
        seen_ranges = (
            starts[matched_indices],
            np.diff(starts, append=len(user_ids))[matched_indices],
        )
        user_vectors = to_matrix(user_columns[0].chunk(0))
        top_k = _TopKState(user_vectors, run["movie_id"].to_numpy(), *seen_ranges, k)
        for movie_ids, movie_vectors in _iter_tiers(movie_files, first_tier_size):
            top_k.challenge(movie_ids, movie_vectors, group_size)
        order = np.lexsort([top_k.ids, -top_k.scores])
        result = {
            "user_id": user_ids[starts[matched_indices]].repeat(k),
            "movie_id": np.take_along_axis(top_k.ids, order, 1).ravel(),
            "score": np.take_along_axis(top_k.scores, order, 1).ravel(),
            "position": np.tile(
                np.arange(1, k + 1, dtype=np.int32), len(matched_indices)
            ),
            "bias": user_vectors[:, 0].repeat(k),
        }
        yield pa.record_batch(result).filter(result["score"] > -np.inf)

    schema = "user_id bigint, movie_id bigint, score double, position int, bias double"
    return seen.map("user_id", ["movie_id"], search_run, schema, without)


class _TopKState:
    """Running top-k movie `ids` and `scores` per user. Each user's history is a slice of `seen`."""

    def __init__(
        self,
        user_vectors: np.ndarray,
        seen: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        k: int,
    ):
        self._tastes = np.column_stack(
            [np.ones(len(user_vectors)), user_vectors[:, 1:]]
        )
        self._seen = seen
        self._starts = starts
        self._lengths = lengths
        self._k = k
        self.ids = np.zeros((len(user_vectors), k), np.int64)
        self.scores = np.full((len(user_vectors), k), -np.inf)

    def challenge(
        self, movie_ids: np.ndarray, movie_vectors: np.ndarray, group_size: int
    ) -> None:
        """Update each user's top-k with any of the given movies that score higher."""
        lower_bounds = -1 - np.abs(self._tastes) @ np.abs(movie_vectors).max(axis=0)
        thresholds = np.maximum(self.scores.min(axis=1), lower_bounds)[:, None]
        # A movie exceeds a user's threshold if the dot product of their augmented vectors is
        # positive, regardless of scaling.
        user_points = np.hstack([self._tastes, -thresholds]) / np.maximum(
            np.abs(thresholds), 1e-3
        )
        movie_points = np.column_stack([movie_vectors, np.ones(len(movie_ids))])
        stack = [(np.arange(len(user_points)), np.argsort(movie_ids))]
        while stack:
            user_indices, candidates = stack.pop()
            group_points = user_points[user_indices]
            candidate_points = movie_points[candidates]
            low = group_points.min(axis=0)
            high = group_points.max(axis=0)
            candidates = candidates[
                candidate_points @ (high + low)
                + np.abs(candidate_points) @ (high - low)
                > -SCORE_TOLERANCE
            ]
            if len(user_indices) <= group_size:
                batch_size = SCORES_PER_STEP // len(user_indices)
                for start in range(0, len(candidates), batch_size):
                    batch = candidates[start : start + batch_size]
                    self._score(user_indices, movie_ids[batch], movie_vectors[batch])
            elif len(candidates):
                axis = np.argmax(high - low)
                is_low = group_points[:, axis] < (low[axis] + high[axis]) / 2
                if not is_low.any():
                    is_low[::2] = True
                stack += [
                    (user_indices[is_low], candidates),
                    (user_indices[~is_low], candidates),
                ]

    def _score(
        self, user_indices: np.ndarray, movie_ids: np.ndarray, movie_vectors: np.ndarray
    ) -> None:
        scores = self._tastes[user_indices] @ movie_vectors.T
        is_candidate = (
            scores > self.scores[user_indices].min(axis=1, keepdims=True)
        ).any(axis=0)
        if not is_candidate.any():
            return
        scores = scores[:, is_candidate]
        movie_ids = movie_ids[is_candidate]
        lengths = self._lengths[user_indices]
        seen_ids = self._seen[concat_ranges(self._starts[user_indices], lengths)]
        columns = np.searchsorted(movie_ids, seen_ids).clip(max=len(movie_ids) - 1)
        is_match = movie_ids[columns] == seen_ids
        scores[
            np.arange(len(user_indices)).repeat(lengths)[is_match], columns[is_match]
        ] = -np.inf
        movie_ids = np.hstack(
            [self.ids[user_indices], np.broadcast_to(movie_ids, scores.shape)]
        )
        scores = np.hstack([self.scores[user_indices], scores])
        top_k_indices = np.argpartition(scores, -self._k, axis=1)[:, -self._k :]
        self.ids[user_indices] = np.take_along_axis(movie_ids, top_k_indices, 1)
        self.scores[user_indices] = np.take_along_axis(scores, top_k_indices, 1)


def _iter_tiers(
    files: list[str], tier_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the stored movie ids and vectors in tiers of increasing size."""
    for uri in files:
        with open_parquet(uri) as file:
            for batch in file.iter_batches(MAX_MOVIES_PER_TIER, use_threads=False):
                while len(batch):
                    tier, batch = batch.slice(0, tier_size), batch.slice(tier_size)
                    yield tier["movie_id"].to_numpy(), to_matrix(tier["vector"])
                    tier_size = min(tier_size * TIER_GROWTH_FACTOR, MAX_MOVIES_PER_TIER)
