"""The command line of the corpus jobs: `python -m halfstar.llm --help`."""

from halfstar.cli import main
from halfstar.jobs import discover_jobs
from halfstar.llm.dedup import queries as dedup
from halfstar.llm.quality import queries as quality
from halfstar.llm.tokens import queries as tokens
from halfstar.llm.vectors import queries as vectors
from halfstar.llm.web import queries as web

if __name__ == "__main__":
    jobs = discover_jobs(web, quality, dedup, tokens, vectors)
    main(commands=jobs, about="Prepare text corpora for training.")
