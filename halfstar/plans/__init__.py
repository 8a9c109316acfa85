"""Batch jobs.

Each job takes a Spark session and a data directory containing the tables in
`halfstar.sources.tables.SCHEMAS`, and returns a DataFrame. Jobs that write tables also take an
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

A rating is valid if it is on the rating scale. Exploded rows are valid ratings repeated once per
genre of their movie. Each `*_sql` module provides reference SQL for the corresponding job module.
"""
