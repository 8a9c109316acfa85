"""DuckDB reference queries for the deduplication jobs. They compare texts rather than hashes."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT_SQL})"""

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^ \t-\r]+') AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[n + 1 : n + 5], ' ')
            FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM texts),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""
