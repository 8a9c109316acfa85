"""Batch byte-pair encoding that uses a trie to encode shared word prefixes only once.

If a word encodes to `t1 .. tn`, the bytes of `t1 .. tk` encode to `t1 .. tk`. A prefix's encoding
is therefore determined by its last token and the encoding of the bytes before that token. The last
token is the unique token that ends the prefix and that BPE would keep intact next to its
predecessor (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
from collections.abc import Iterator
from functools import lru_cache

from halfstar.llm.tokens.vocabulary import Vocabulary

PAIR_CACHE_SIZE = 2**18
NO_TOKEN = -1


class _Node:
    """A radix trie node for `word[:depth]`. Non-branching paths are compressed into one edge."""

    __slots__ = ("word", "depth", "children")

    def __init__(self, word: bytes, depth: int, children: dict[int, "_Node"]):
        self.word = word
        self.depth = depth
        self.children = children

    def insert(self, word: bytes) -> None:
        """Insert a word below this node. A node is terminal if `len(node.word) == node.depth`."""
        node, size = self, len(word)
        while node.depth < size:
            byte = word[node.depth]
            child = node.children.get(byte)
            if child is None:
                node.children[byte] = _Node(word, size, {})
                return
            prefix_len = node.depth + 1
            limit = min(child.depth, size)
            while prefix_len < limit and child.word[prefix_len] == word[prefix_len]:
                prefix_len += 1
            if prefix_len < child.depth:
                child = node.children[byte] = _Node(
                    word, prefix_len, {child.word[prefix_len]: child}
                )
            node = child
        node.word = word


class TrieBpe:
    """A BPE encoder that traverses a trie of the input words depth-first."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        self._lengths = [len(token) for token in tokens]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}

        # The merge that produces each token, as (rank, left, right). Some tokens are unreachable.
        self._origins = {
            n: (-1, n, n) for n, token in enumerate(tokens) if len(token) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            both_reachable = left in self._origins and right in self._origins
            if both_reachable and not self._merges_across(left, right, before=rank):
                self._origins.setdefault(merged, (rank, left, right))

        prefixes = (
            tokens[n][:size]
            for n in self._origins
            for size in range(1, self._lengths[n])
        )
        self._token_by_prefix = dict.fromkeys(prefixes, NO_TOKEN)
        self._token_by_prefix.update((tokens[n], n) for n in self._origins)
        self._would_merge = lru_cache(PAIR_CACHE_SIZE)(self._merges_across)

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct, non-empty word with its token IDs."""
        root = _Node(b"", 0, {})
        for word in words:
            root.insert(word)

        # For each prefix of the current path, track its last token and the start offset of its
        # longest suffix that is also a token prefix.
        last_tokens, suffix_starts = [NO_TOKEN], [0]
        stack = [(0, child) for child in root.children.values()]
        while stack:
            parent_depth, node = stack.pop()
            del last_tokens[parent_depth + 1 :], suffix_starts[parent_depth + 1 :]
            self._descend(node, last_tokens, suffix_starts)
            if node.depth == len(node.word):
                yield node.word, self._trace_back(last_tokens)
            for child in node.children.values():
                stack.append((node.depth, child))

    def _descend(
        self, node: _Node, last_tokens: list[int], suffix_starts: list[int]
    ) -> None:
        """Append the state for each prefix along the edge leading to `node`."""
        word = node.word
        get_token = self._token_by_prefix.get
        would_merge = self._would_merge
        for end in range(len(last_tokens), node.depth + 1):
            start = suffix_starts[-1]
            while (token := get_token(word[start:end])) is None:
                start += 1
            suffix_starts.append(start)
            while token == NO_TOKEN or (
                start and would_merge(last_tokens[start], token)
            ):
                start += 1
                token = get_token(word[start:end], NO_TOKEN)
            last_tokens.append(token)

    def _trace_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(last_tokens[end])
            end -= self._lengths[ids[-1]]
        ids.reverse()
        return ids

    def _merges_across(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return whether BPE would merge across the two tokens' boundary at a rank below `before`.

        Undoes each token's merges in reverse order. A pair spanning the boundary would have merged
        if it has priority over the merge that consumed either side.
        """
        while self._ranks.get((left, right), math.inf) >= before:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, before = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary pair wins a tie.
                right, before = right_prefix, right_rank + 1
            else:
                return False
        return True
