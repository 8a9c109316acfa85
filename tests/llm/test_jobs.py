"""Jobs match their reference SQL and run from the command line."""

import runpy
import sys

import pytest

from halfstar import cli
from halfstar.llm.dedup.queries import exact_duplicate_groups, near_duplicate_components
from halfstar.llm.web.queries import archived_pages
from tests.checks import assert_matches_sql, get_reference_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    prose,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    near_duplicates = [
        replace_random_words(prose(n % 3, 200), n % 5, n) for n in range(40)
    ]
    documents_df = documents(
        spark, assign_doc_ids([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *near_duplicates])
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    pages_df = documents_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    pages_df.write.parquet(str(data_dir / "pages.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [archived_pages, exact_duplicate_groups, near_duplicate_components]
)
@pytest.mark.parametrize("data", ["odd_corpus", "sample_data"])
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        job(spark, data_dir), get_reference_sql(job), data_dir, ["documents", "pages"]
    )


def test_cli_runs_job(spark, odd_corpus, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        sys, "argv", ["halfstar.llm", "main_texts", odd_corpus, "--show", "2"]
    )
    runpy.run_module("halfstar.llm", run_name="__main__")
    assert "n_chars" in capsys.readouterr().out
