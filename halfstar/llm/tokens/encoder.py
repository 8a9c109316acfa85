"""Encode batches of text, caching token ids per word to avoid re-encoding repeated words."""

import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from halfstar.llm.arrays import Ragged
from halfstar.llm.tokens.vocabulary import BYTE_CHARACTERS, TOKEN_ID_DTYPE
from halfstar.llm.tokens.words import split_words

# Takes distinct words and yields (word, token ids) pairs in any order.
WordEncoder = Callable[[list[bytes]], Iterable[tuple[bytes, list[int]]]]

# Takes texts and returns their flattened words and the word offset of each text.
PreTokenizer = Callable[[Ragged], tuple[Ragged, np.ndarray]]

CACHE_BYTES = 64 * 2**20
CACHE_ENTRY_OVERHEAD = 130


class Encoder:
    """Encodes text word by word, caching up to `CACHE_BYTES` of results across batches."""

    def __init__(
        self,
        encode_words: WordEncoder,
        special_ids: dict[bytes, int],
        pre_tokenizer: PreTokenizer | None = None,
    ):
        self._encode_words = encode_words
        self._split = pre_tokenizer or partial(split_words, special_tokens=special_ids)
        self._specials = {
            token: array("I", [token_id]).tobytes()
            for token, token_id in special_ids.items()
        }
        self.forget()

    def forget(self) -> None:
        """Clear the word cache to free memory, keeping only the special tokens."""
        self._known = dict(self._specials)
        self._known_bytes = 0

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, with `end_id` appended if provided."""
        words, word_offsets = self._split(Ragged.from_arrow(texts))
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_per_word = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.from_arrow(
            ids_per_word.take(dict_encoded.indices), TOKEN_ID_DTYPE
        ).joined(word_offsets)
        if end_id is None:
            return ids
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _look_up(self, words: list[bytes]) -> pa.Array:
        cache = self._known
        results = list(map(cache.get, words))
        misses = {
            words[index]: index for index, ids in enumerate(results) if ids is None
        }
        for word, ids in self._encode_words(list(misses)):
            results[misses[word]] = cache[word] = packed = array("I", ids).tobytes()
            self._known_bytes += CACHE_ENTRY_OVERHEAD + len(word) + len(packed)
        if self._known_bytes > CACHE_BYTES:
            self._forget_newest()
        return pa.array(results, pa.large_binary())

    def _forget_newest(self) -> None:
        """Evict the newest entries. Common words appear early, so these are least likely to recur."""
        while self._known_bytes > CACHE_BYTES * 3 // 4:
            word, packed = self._known.popitem()
            self._known_bytes -= CACHE_ENTRY_OVERHEAD + len(word) + len(packed)


@lru_cache(maxsize=1)
def library_encoder(definition: str, with_specials: bool = True) -> Encoder:
    """Return an encoder backed by the `tokenizers` library, cached per process.

    If `with_specials` is false, special token strings are encoded as plain text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        for word in words:
            characters, _ = codecs.charmap_decode(word, "strict", BYTE_CHARACTERS)
            yield word, [token.id for token in tokenize(characters)]

    special_tokens = tokenizer.get_added_tokens_decoder() if with_specials else {}
    return Encoder(
        encode_words,
        {
            token.content.encode(): token_id
            for token_id, token in special_tokens.items()
        },
    )
