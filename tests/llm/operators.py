"""Wrappers that call each corpus operator with a documents DataFrame and an output folder."""

from halfstar.llm.dedup.exact import find_exact_duplicates
from halfstar.llm.dedup.jaccard import JaccardJoin
from halfstar.llm.dedup.simhash import simhash_components
from halfstar.llm.dedup.winnowing import remove_repeated_runs
from halfstar.llm.quality.classifier import fit_ordinal_model
from halfstar.llm.quality.rules import evaluate_quality_rules
from halfstar.llm.tokens.alignment import align_documents
from halfstar.llm.tokens.bpe import encode_documents
from halfstar.llm.tokens.packing import (
    build_sequences,
    chunk_documents,
    assign_chunk_positions,
    split_sequences,
)
from halfstar.llm.tokens.token_store import read_token_store, write_token_store
from halfstar.llm.web.archive_reader import list_packages, read_index, read_records
from halfstar.llm.web.archive_writer import write_archives
from halfstar.llm.web.tag_paths import extract_page_text


def as_pages(rows):
    return rows.selectExpr("*", "doc_id AS page_id", "text AS html", "NULL AS url")


def through_archives(rows, folder):
    write_archives(as_pages(rows), folder)
    records = read_records(read_index(list_packages(rows.sparkSession, folder)))
    return records.select("page_id", "record_type", "payload")


def through_token_store(rows, folder):
    write_token_store(rows, folder)
    return read_token_store(rows.sparkSession, folder)


def graded(rows, _):
    return fit_ordinal_model(
        rows, rows.selectExpr("doc_id", "1 grade"), n_features=64
    ).grade(rows)


ID_KEYED_OPERATORS = {
    "line dedup": lambda rows, _: remove_repeated_runs(rows),
    "archives": through_archives,
    "packing": lambda rows, _: assign_chunk_positions(chunk_documents(rows, 2, 16), 16),
    "sequences": lambda rows, _: split_sequences(
        build_sequences(chunk_documents(rows, 2, 16), 16)
    ),
    "exact dedup": lambda rows, _: find_exact_duplicates(rows),
    "token store": through_token_store,
    "jaccard join": lambda rows, _: JaccardJoin(rows).components(),
    "simhash": lambda rows, _: simhash_components(rows),
}
ROW_WISE_OPERATORS = {
    "extraction": lambda rows, _: extract_page_text(as_pages(rows)),
    "rules": lambda rows, _: evaluate_quality_rules(rows)[0],
    "classifier": graded,
    "bpe": lambda rows, _: encode_documents(rows, with_decoded=True),
    "alignment": lambda rows, _: align_documents(rows),
}
OPERATORS = ID_KEYED_OPERATORS | ROW_WISE_OPERATORS
