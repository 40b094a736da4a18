"""Token counts by greedy longest match, in one pass over each word.

The vocabulary forms a trie. A node whose string cannot be extended by the
next byte has a failure link to the node that stands for the rest after its
leading pieces are taken off, and the number of those pieces. Following links
therefore counts the pieces of a word in linear time without building them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.shared import WordMemory, scan_texts

END = 256
WORD_END = "</w>"


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def vocabulary_strings(tokenizer_json: str) -> list[tuple[int, ...]]:
    """The vocabulary's tokens as byte values, with ``END`` for an end-of-word mark; special tokens are left out."""
    data = json.loads(tokenizer_json)
    special = {t["content"] for t in data.get("added_tokens", [])}
    symbols = byte_symbols()
    strings = []
    for token in data["model"]["vocab"]:
        if token in special:
            continue
        body = token.removesuffix(WORD_END)
        strings.append((*[symbols[c] for c in body], *[END] * (token != body)))
    return strings


class LongestMatch:
    """Counts the pieces of byte strings under greedy longest match."""

    def __init__(self, strings: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for string in strings:
            node = 0
            for c in string:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            whole[node] = True
        self.fail: list[int] = [-1] * len(self.next)
        self.popped: list[int] = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if whole.get(node):
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    rest, count = self.fail[parent], self.popped[parent]
                    while rest >= 0 and c not in self.next[rest]:
                        count += self.popped[rest]
                        rest = self.fail[rest]
                    if rest >= 0:
                        self.fail[node], self.popped[node] = self.next[rest][c], count
            level = below

    def count(self, word: Iterable[int]) -> int:
        """Pieces of ``word``; 1 if it cannot be cut into pieces, 0 if it is empty."""
        node = pieces = 0
        for c in word:
            while c not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node > 0:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces if node == 0 else 1


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> WordMemory:
    import regex

    matcher = LongestMatch(vocabulary_strings(tokenizer_json))
    parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def count(word: bytes) -> int:
        text = unicodedata.normalize("NFC", word.decode("utf-8", "replace")).lower()
        return sum(matcher.count([*part.encode(), END]) for part in parts.findall(text))

    return WordMemory(count)


def count_tokens(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` (white-space separated) and ``n_tokens``.

    Words are lower-cased and cut at changes between letters, digits and other
    characters; every part is then cut into the longest vocabulary entries from
    the left. Null and blank texts have no tokens; repeated rows are counted
    each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make_task():
        pieces = _counter(vocabulary.value).__getitem__

        def run(texts: list[bytes]) -> dict[str, list[int]]:
            made: dict[str, list[int]] = {"n_words": [], "n_tokens": []}
            for text in texts:
                words = text.split()
                made["n_words"].append(len(words))
                made["n_tokens"].append(sum(map(pieces, words)))
            return made

        return run

    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return scan_texts(docs, [doc_id], text, make_task, fields).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), "n_words", "n_tokens")
