"""Operators on embeddings: rows with a `vec_id` and a numeric array."""
