"""Detect repeated line spans, exact duplicate documents and near-duplicate documents."""
