"""DataFrame transformations for each step of a rating study."""
