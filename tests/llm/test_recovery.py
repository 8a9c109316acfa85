"""Every operator returns the same result when tasks fail partway through and are retried."""

import pytest

from tests.failures import inject_task_failure
from tests.llm.corpora import (
    documents,
    replace_random_words,
    junk,
    assign_doc_ids,
    prose,
)
from tests.llm.operators import OPERATORS

TEXTS = assign_doc_ids(
    [
        *(prose(n % 12, 200) for n in range(20)),
        *(replace_random_words(prose(0, 200), 2, n) for n in range(5)),
        *map(junk, range(5)),
    ]
)


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so operators start processing before the injected failure."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, small_batches, tmp_path, name
):
    df = documents(spark, TEXTS, n_partitions=2)
    failure_marker = tmp_path / "failed"
    expected = OPERATORS[name](df, str(tmp_path / "undisturbed")).collect()
    actual = OPERATORS[name](
        inject_task_failure(df, failure_marker), str(tmp_path / "retried")
    ).collect()
    assert failure_marker.exists()
    assert sorted(actual) == sorted(expected)
    assert {row[0] for row in actual} == set(TEXTS)
