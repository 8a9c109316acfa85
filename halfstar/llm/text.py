"""Word splitting and lowercasing rules shared by SQL expressions and byte-level code."""

from string import ascii_lowercase, ascii_uppercase

# Words are delimited by ASCII whitespace: the space character and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Only A-Z are lowercased, so results do not depend on the locale or Unicode version.
LOWER_CASE_TABLE = bytes(range(256)).lower()


def words_sql(text_expr: str) -> str:
    """Build SQL that splits text into an array of words."""
    return f"regexp_extract_all({text_expr}, '[^{WHITE_SPACE}]+', 0)"


def lower_case_sql(text_expr: str) -> str:
    """Build SQL that lowercases ASCII letters only."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`, evaluated once even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"
