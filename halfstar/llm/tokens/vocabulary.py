"""Load the vocabulary and merges of a byte-level BPE tokenizer from its JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token IDs are serialized between tasks as binary values of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Codec for stored token IDs. Half of their bytes are zeros, which Snappy compresses poorly.
ID_COMPRESSION = "zstd"

# Printable bytes map to themselves in a vocabulary file. The rest map to code points from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = tuple(byte for byte in range(256) if byte not in _PRINTABLE)
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, and merges as (left, right, merged) tuples in rank order."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse the contents of a tokenizer JSON file."""
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        by_id = {token_id: token for token, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in by_id:
                by_id[token_id] = token.translate(char_to_byte).encode("latin-1")
        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [by_id.get(n, b"") for n in range(max(by_id) + 1)], merges, special_ids
        )


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the `TOKENIZER_DIR` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a tokenizer file, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name))


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file so executors do not need a local copy."""
    path = resolve_tokenizer_path(path, DEFAULT_TOKENIZER)
    tokenizer_json = path.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
        and all(character in model["vocab"] for character in BYTE_CHARACTERS)
    )
