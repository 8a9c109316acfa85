"""Text quality signals, computed in one pass of Spark SQL expressions without a shuffle."""

from pyspark.sql import DataFrame

from halfstar.llm.tables import select_texts
from halfstar.llm.text import WHITE_SPACE, let_sql, words_sql

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 3

_WORD_END = f"(?![^{WHITE_SPACE}])"
_PLAIN_WORD = rf"""[("]?[\p{{L}}\p{{M}}\x27’-]++[)"]?[.,;:!?]?[)"]?{_WORD_END}"""

# Both patterns start with a single character class, so matching fails fast at most positions.
_IRREGULAR_WORD = rf"\s(?![a-z]++ )(?!{_PLAIN_WORD})\S"
_SENTENCE_END = f"""[.!?。！？](?:[)"]?{_WORD_END}|(?<=[。！？]))"""


def text_signals(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the following counts per row. All are zero for null or empty text.

    - `n_words`, `word_chars` (code points in words) and `n_distinct_words`
    - `n_symbols`: characters in `SYMBOLS`
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line)
    - `n_repeat_words`: words covered by a trigram that occurs more than once
    - `n_non_letters` (within words), `n_capitals` and `n_sentence_ends`
    - `n_short_words`: words of two or three characters, typical of function words in many languages
    - `n_odd_words`: words that are not just letters with optional ordinary punctuation around them
    """
    tokenized_df = select_texts(documents).selectExpr(
        "*",
        f"{words_sql('text')} AS words",
        f"filter(split(text, '\n'), line -> btrim(line, '{WHITE_SPACE}') != '') AS lines",
        # Most characters are lowercase letters or whitespace, which three of the counts can skip.
        f"regexp_replace(text, '[a-z{WHITE_SPACE}]+', '') AS marks",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_matches_sql(f"[{SYMBOLS}]", "marks"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql(),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_non_letters": _count_matches_sql(r"[^\p{L}\p{M}]", "marks"),
        "n_capitals": _count_matches_sql(r"\p{Lu}", "marks"),
        "n_sentence_ends": _count_matches_sql(_SENTENCE_END),
        "n_short_words": "size(filter(words, word -> length(word) IN (2, 3)))",
        "n_odd_words": _count_matches_sql(_IRREGULAR_WORD, "concat(' ', text)"),
    }
    return tokenized_df.selectExpr(
        "doc_id", *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items())
    )


def _count_matches_sql(pattern: str, text_expr: str = "text") -> str:
    return f"regexp_count({text_expr}, r'{pattern}')"


def _repeated_words_sql() -> str:
    """Build SQL that counts the words covered by repeated n-grams.

    Hashes sort faster than strings, so only n-grams that share a hash are compared as text.
    """
    offsets = range(PHRASE_WORDS)
    ngram = ", ".join(f"words[start + {offset}]" for offset in offsets)
    starts = f"sequence(0, size(words) - {PHRASE_WORDS})"
    hashed = f"transform({starts}, start -> shiftleft(xxhash64({ngram}), 32) | start)"
    candidate_starts = _filter_duplicate_keys_sql(
        hashed, key="shiftright({}, 32)", value=f"int({{}} & {2**31 - 1})"
    )
    candidates = f"transform({candidate_starts}, start -> struct(concat_ws(' ', {ngram}) phrase, start at))"
    repeat_starts = _filter_duplicate_keys_sql(
        candidates, key="{}.phrase", value="{}.at"
    )
    positions = ", ".join(f"start + {offset}" for offset in offsets)
    n_covered = f"size(array_distinct(flatten(transform({repeat_starts}, start -> array({positions})))))"
    return f"if(size(words) <= {PHRASE_WORDS}, 0, {n_covered})"


def _filter_duplicate_keys_sql(items: str, key: str, value: str) -> str:
    """Build SQL for the `value` of each item with a duplicate `key`. Items must sort by `key`."""
    current_key, prev_key, next_key = map(
        key.format, ("item", "get(sorted, n - 1)", "get(sorted, n + 1)")
    )
    duplicates = f"filter(sorted, (item, n) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    values = f"transform({duplicates}, item -> {value.format('item')})"
    return let_sql("sorted", f"sort_array({items})", values)
