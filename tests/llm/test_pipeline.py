"""Each pipeline stage filters out the expected documents and passes the rest through unchanged."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import Settings, apply_quality_classifier
from halfstar.functions.literals import local_table
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.tokens.packing import split_sequences
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    documents,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
)

CLEAN_DOCS = {n: prose(n, 300) for n in range(100)}
RULE_REJECTED_DOCS = {
    100 + n: text
    for n, text in enumerate([None, "", "Too short.", *map(junk, range(20))])
}
# Synthetic spam and toxic documents that pass the quality rules. Only their labels identify them.
SPAM_DOCS = {
    200 + n: prose(200 + n).replace(".", " buy cheap pills.") for n in range(30)
}
TOXIC_DOCS = {
    250 + n: prose(250 + n, 300).replace(".", " grumbleworm.", 2) for n in range(30)
}
EXACT_DUPLICATES = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[0].replace("the", "THE")}
NEAR_DUPLICATES = {400 + n: replace_random_words(CLEAN_DOCS[1], 2, n) for n in range(3)}
CORPUS = (
    CLEAN_DOCS
    | RULE_REJECTED_DOCS
    | SPAM_DOCS
    | TOXIC_DOCS
    | EXACT_DUPLICATES
    | NEAR_DUPLICATES
)

EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [1, 3],
    "quality_classifier": [1, 1, 3, None],
    "exact_dedup": [1, 3, 5],
    "jaccard_join": [1, 3, 4, 5],
    "packing": [1, 3, 4, 5],
}


def write_corpus(spark, data_dir, labelled_ids):
    df = documents(spark, CORPUS).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source"
    )
    df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [
        (n, int(n in CLEAN_DOCS | TOXIC_DOCS), int(n in TOXIC_DOCS))
        for n in labelled_ids
    ]
    schema = "doc_id bigint, quality int, toxic int"
    local_table(spark, labels, schema).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    labelled_ids = [
        n for n in CLEAN_DOCS | RULE_REJECTED_DOCS | SPAM_DOCS | TOXIC_DOCS if n % 3
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), labelled_ids)


def test_stages_drop_expected_documents_and_sequences_decode(
    spark, corpus_dir, store, tokenizer
):
    corpus_pipeline.run(spark, corpus_dir, store.folder, Settings(max_tokens=600))
    dropped_by_stage = [
        RULE_REJECTED_DOCS,
        SPAM_DOCS | TOXIC_DOCS,
        {0, 300},
        NEAR_DUPLICATES,
    ]
    remaining = read_corpus_table(spark, corpus_dir, "documents").collect()
    for (name, _), ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        remaining = [row for row in remaining if row.doc_id not in ids]
        assert sorted(store.read(name).collect()) == sorted(remaining)

    sequences, ids = store.read("packing"), defaultdict(list)
    for chunk in sorted(split_sequences(sequences).collect()):
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
    decoded = {
        doc_id: (tokenizer.decode(tokens[:-1]), tokens[-1])
        for doc_id, tokens in ids.items()
    }
    assert decoded == {row.doc_id: (row.text, 2) for row in remaining}
    max_length, max_chunks = sequences.selectExpr(
        "max(n_tokens)", "max(size(pieces))"
    ).first()
    assert max_length == 600 and max_chunks > 1


def test_lower_min_grade_keeps_toxic_documents(spark, corpus_dir):
    df = documents(spark, CLEAN_DOCS | SPAM_DOCS | TOXIC_DOCS)
    filtered_df = apply_quality_classifier(spark, df, corpus_dir, Settings(min_grade=1))
    assert dict(filtered_df.collect()) == CLEAN_DOCS | TOXIC_DOCS


def test_classifier_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    df = documents(spark, CLEAN_DOCS)
    unlabelled_dir = write_corpus(spark, tmp_path, [])
    assert (
        dict(apply_quality_classifier(spark, df, unlabelled_dir).collect())
        == CLEAN_DOCS
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[2]),
        (3, prose(3, 50_000)),
    ]
    df = with_conflicting_columns(documents(spark, [*rows, (4, None), (5, "")]))
    result = stage(spark, df, corpus_dir)
    if name == "packing":
        output_rows = split_sequences(result).filter("piece = 0").collect()
    else:
        output_rows = result.collect()
        assert result.columns == df.columns and set(output_rows) <= set(df.collect())
    assert (
        sorted((row.doc_id for row in output_rows), key=str)
        == EXPECTED_EDGE_CASE_IDS[name]
    )
    assert stage(spark, df.limit(0), corpus_dir).collect() == []
