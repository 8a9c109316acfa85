"""Jobs that tokenize the documents in a corpus directory and report digests of the token IDs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.tables import deduplicate_by_id, read_corpus_table, select_texts
from halfstar.llm.tasks import small_transfers
from halfstar.llm.tokens.alignment import align_documents
from halfstar.llm.tokens.bpe import encode_documents
from halfstar.llm.tokens.link_counts import count_linked_ids, score_alignments
from halfstar.llm.tokens.packing import chunk_documents, assign_chunk_positions
from halfstar.llm.tokens.token_store import read_token_store, write_token_store
from halfstar.llm.tokens.vocabulary import ID_COMPRESSION
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store

PACKING_END_ID = 2
STORE_END_ID = 0

# Alignment rows are large and readers decode thousands at once; small row groups cap the batch size.
ALIGNMENT_LAYOUT = {"compression": ID_COMPRESSION, "parquet.block.size": str(4 * 2**20)}


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return SHA-256 digests of its token IDs and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store, read it back, and return each document's position and checksum."""
    store_path = Store.at(spark, output).next_path("tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_path, STORE_END_ID
    )
    stored = read_token_store(spark, store_path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def aligned_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score its links by their corpus frequency.

    Writes the `alignments` table and the `linked_ids` table of document frequencies.
    """
    store = Store.at(spark, output)
    texts = deduplicate_by_id(
        select_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    count_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    with small_transfers(spark):
        alignments = store.write(
            "alignments", align_documents(texts), **ALIGNMENT_LAYOUT
        )
        linked_ids = store.write("linked_ids", count_linked_ids(alignments))
        scored = score_alignments(alignments, linked_ids)
        return write_scratch_table(
            scored.select("doc_id", *count_columns, "groups_sha256")
        )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and checksum."""
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), PACKING_END_ID
    )
    return assign_chunk_positions(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )
