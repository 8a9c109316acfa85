"""Small synthetic test corpora, including intentionally low-quality text."""

import random

from pyspark.sql import functions as F

from halfstar.functions.literals import local_table

SYLLABLES = "ka lo mi ren tas vu ol bri sen dor pha él".split()
FUNCTION_WORDS = "the of and to in is it on".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "ONE",
    "Two words",
    "two\x0bwords\n",
    "É is not lowered",
    "é is not lowered",
    "no\N{NO-BREAK SPACE}break \x00 nul \x1c\x85 and 🎞 wide\N{LINE SEPARATOR}one",
    "it's <|endoftext|>  <|endoftext|>'ll do\n\n<|endoftext|>",
    "a a a a a a a a a",
    "# $ % & | < > *\n# $ % & | < > *\n\n\n",
]


def vocabulary(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def prose(seed, n_words=120, words_per_line=40):
    """Generate sentences of synthetic words mixed with function words."""
    rng = random.Random(seed)
    vocab = vocabulary(rng, n_words)
    words = [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else word for word in vocab
    ]
    for end in range(9, n_words, 10):
        words[end - 9], words[end] = words[end - 9].capitalize(), f"{words[end]}."
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(map(" ".join, lines))


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    variants = (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
    )
    return variants[seed % len(variants)]


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def assign_doc_ids(texts):
    """Key texts by non-contiguous ids that start negative and grow beyond 32 bits."""
    return {(i - 2) * 1_000_000_007: text for i, text in enumerate(texts)}


def documents(spark, texts, n_partitions=3):
    """Build a DataFrame of `doc_id` and `text` from a dict or from pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return local_table(spark, pairs, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def pages(spark, rows):
    return local_table(spark, rows, "page_id bigint, url string, html string").coalesce(
        3
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' intermediate columns."""
    names = """row place count kept score key size rank lines words runs node length _slice n_words
        fingerprint parent bucket ids steps piece serial label"""
    return df.withColumns(dict.fromkeys(names.split(), F.lit("extra")))
