"""Structured Streaming jobs.

Each call processes the files added since the last call with the same `output` directory and
returns the updated table. Offsets and state are checkpointed in that directory, so an interrupted
call is safe to retry. Arbitrarily late data is accepted, so the jobs do not use watermarks.
"""
