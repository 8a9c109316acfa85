"""Filter documents by quality, using heuristic rules or a model trained on ratings."""
