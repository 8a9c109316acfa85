r"""Pre-tokenize text batches into the words that a byte-level BPE tokenizer encodes independently.

The splits match the standard regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed by comparing the character classes of adjacent bytes, which is many times faster.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.arrays import Ragged, translate

LETTER, NUMBER, OTHER, WHITE, NOT_ASCII = range(5)

# The contraction suffixes in the regex, without the leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(
    texts: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Split UTF-8 `texts` and return the flattened words and each text's word offset.

    Each special token becomes a separate word and acts as a text boundary.
    """
    data, size = texts.values, len(texts.values)
    special_spans = _find_all(texts, special_tokens)
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[special_spans.ravel()] = True

    classes = _classify_bytes(data)
    is_split = is_boundary.copy()
    is_class_change = (classes[1:] != classes[:-1]) & ~is_boundary[1:size]
    is_split[1:size] |= is_class_change & (data[:-1] != ord(" "))

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    ends_whitespace = is_class_change & (classes[:-1] == WHITE)
    is_split[: len(ends_whitespace)] |= ends_whitespace & (data[:-1] < 0x80)
    last_bytes = np.flatnonzero(ends_whitespace & (data[:-1] >= 0x80))
    is_split[last_bytes - np.where(data[last_bytes - 1] >= 0xC0, 1, 2)] = True

    _split_contractions(data, is_split, is_boundary)
    for start, stop in special_spans.tolist():
        is_split[start + 1 : stop] = False
    word_offsets = np.flatnonzero(is_split)
    return Ragged(data, word_offsets), np.searchsorted(word_offsets, texts.offsets)


def _find_all(texts: Ragged, strings: Collection[bytes]) -> np.ndarray:
    """Return (start, stop) byte offsets for each match of `strings` within a single text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    bounds = pairwise(texts.offsets.tolist()) if strings else ()
    spans = [
        match.span()
        for span in bounds
        for match in pattern.finditer(texts.values, *span)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _split_contractions(
    data: np.ndarray, is_split: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    table = bytes(
        _classify_code_point(byte) if byte < 0x80 else NOT_ASCII for byte in range(256)
    )
    classes = translate(data, table)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    class_by_code_point = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_by_code_point[distinct] = [
        _classify_code_point(code_point) for code_point in distinct.tolist()
    ]
    n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(class_by_code_point[code_points], n_bytes)
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for character_class, sample_char in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + chr(code_point))) == 1:
            return character_class
    return WHITE
