"""Benchmark passages inside documents, by Wu-Manber search for many patterns at once.

Every run of ten words of a benchmark item is a pattern. A shift table tells,
for the block of eight bytes that ends a search window, how far the window can
move without missing a pattern; most blocks of ordinary text occur in no
pattern and skip many positions. Where the shift is zero, the block selects
the few patterns it may end, and these are compared with the text directly.
The windows of a whole batch of texts move side by side in NumPy arrays.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.shared import materialise, scan_texts

#: Lower-cases A-Z and turns every ASCII byte that is neither a digit nor a letter into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
LANE = 2048
#: Benchmark text compiled into one searcher; a larger benchmark is searched in several passes.
#: A task holds about 150 times as much in patterns and tables.
PASS_BYTES = 2 << 20


def word_text(text: bytes) -> bytes:
    """The words of a text, each between single spaces."""
    words = text.translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


def item_windows(text: bytes, width: int) -> set[bytes]:
    """Every run of ``width`` words, or the whole text if it has fewer words."""
    words = word_text(text).split()
    if not words:
        return set()
    last = max(1, len(words) - width + 1)
    return {b" " + b" ".join(words[i:i + width]) + b" " for i in range(last)}


class _Searcher:
    """Patterns of at least ``least`` bytes; ``least`` sets block size and longest shift."""

    def __init__(self, patterns: list[bytes]):
        self.least = min(map(len, patterns))
        self.block = min(8, self.least)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        # Patterns overlap, so they bring a few new blocks each; a table of 16 slots or more a pattern stays sparse.
        self.unused_bits = np.uint64(64 - max(18, len(patterns).bit_length() + 4))
        self.shift = np.full(1 << (64 - int(self.unused_bits)), self.least - self.block + 1, np.int32)
        self.ends: dict[int, list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns), np.uint8).reshape(-1, self.least)
        blocks = np.zeros((len(patterns), 8), np.uint8)
        for end in range(self.block, self.least + 1):  # later blocks allow shorter shifts, and overwrite
            blocks[:, :self.block] = heads[:, end - self.block:end]
            self.shift[self._slot(blocks.view("<u8")[:, 0])] = self.least - end
        for block, p in zip(blocks.view("<u8")[:, 0].tolist(), patterns):
            self.ends[block].append(p)

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> self.unused_bits

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """All (start, pattern) occurrences; ``text`` ends with at least eight bytes no pattern has."""
        words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
        at = np.arange(self.least - self.block, len(words), LANE)
        stop = np.minimum(at + LANE, len(words))
        found = []
        while len(at):
            blocks = words[at] & self.mask
            step = self.shift[self._slot(blocks)]
            for end, block in zip(at[step == 0].tolist(), blocks[step == 0].tolist()):
                start = end + self.block - self.least
                found += [(start, p) for p in self.ends.get(block, ()) if text.startswith(p, start)]
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return found


class PassageFinder:
    """Finds the word windows of benchmark items (``(item_id, text)`` pairs) in batches of texts."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for window in item_windows(text, width):
                owners[window].add(item)
        self.owners = {w: sorted(o) for w, o in owners.items()}
        # Short patterns allow short shifts only, so they are searched apart from the long ones.
        classes = [[p for p in owners if low <= len(p) < high] for low, high in ((0, 8), (8, 24), (24, 1 << 62))]
        self.searchers = [_Searcher(c) for c in classes if c]

    def __call__(self, texts: list[bytes]) -> dict[str, list]:
        """Per text: word count, hit word ranges as [first, end) pairs, and items found."""
        plain = [word_text(t) for t in texts]
        starts = np.cumsum([0, *(len(p) + 1 for p in plain)])
        joined = b"\n".join(plain) + b"\n" * 9
        hits: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for searcher in self.searchers:
            found = searcher.find(joined)
            owner = np.searchsorted(starts, [start for start, _ in found], "right") - 1
            for doc, (start, pattern) in zip(owner.tolist(), found):
                hits[doc].append((start - int(starts[doc]), pattern))
        spans: list[list[dict]] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        for doc, own in hits.items():
            spaces = np.flatnonzero(np.frombuffer(plain[doc], np.uint8) == 32)
            first = np.searchsorted(spaces, [start for start, _ in own])
            ranges = {(int(f), int(f) + p.count(b" ") - 1) for f, (_, p) in zip(first, own)}
            spans[doc] = [{"first": a, "end": b} for a, b in merge_ranges(ranges)]
            items[doc] = sorted({i for p in {p for _, p in own} for i in self.owners[p]})
        return {"n_words": [max(0, p.count(b" ") - 1) for p in plain], "spans": spans, "items": items}


def merge_ranges(ranges) -> list[tuple[int, int]]:
    """Union of half-open ranges, in order."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _merge_hits(spans, more):
    """Union of two lists of word ranges, as a column expression."""
    empty = F.lit(None).cast(FIELDS["spans"].dataType)
    ordered = F.array_sort(F.concat(spans, more))
    return F.aggregate(ordered, F.coalesce(empty, F.array().cast(FIELDS["spans"].dataType)), lambda done, r: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= r["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["end"], r["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(r))))


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", width: int = 10,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Benchmark passages in every document: ``row`` (struct of ``keep``), ``n_words``, ``spans``, ``items``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased. ``spans`` are the
    merged ranges of words covered by any window of an item, ``items`` the
    identifiers of the items found. Null or wordless texts have no words and
    no hits; an item without an identifier goes by the empty string.

    The benchmark is compiled in parts of about ``pass_bytes``, which bounds
    what is sent to the executors; each further part is one more pass.
    """
    listed = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                              F.col("text").cast("binary").alias("text")).where("text is not null")
    size = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // pass_bytes) + 1
    result = None
    for part in range(parts):
        own = listed.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct()
        items = docs.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in own.toLocalIterator()])
        task = lambda items=items: PassageFinder(items.value, width)
        if result is None:
            result = scan_texts(docs, keep if parts == 1 else [*keep, *({text} - {*keep})], text, task, FIELDS)
            continue
        before = materialise(result, "passages").select(F.struct("*").alias("before"), F.col(f"row.`{text}`").alias("text"))
        more = scan_texts(before, ["before"], "text", task, FIELDS)
        result = more.select(
            "row.before.row", "n_words", _merge_hits(F.col("row.before.spans"), F.col("spans")).alias("spans"),
            F.array_sort(F.array_union("row.before.items", "items")).alias("items"))
    return result


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  width: int = 10) -> DataFrame:
    """Per document: word count, words inside benchmark passages, number and digest of the items found."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return find_passages(docs, benchmark, [doc_id], text, width).select(
        F.col(f"row.`{doc_id}`").alias("doc_id"), "n_words", hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark, docs.columns, text, width)
    return found.where(F.size("spans") == 0).select(*[F.col(f"row.`{c}`") for c in docs.columns])
