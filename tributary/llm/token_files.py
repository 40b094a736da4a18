"""Token ids of a corpus in compact binary files.

Ids are stored in blocks of 1024 by patched frame of reference: the block's
minimum is subtracted, the differences are packed at the width that holds most
of them, and the rest go to an exception list. An index of block starts allows
reading from any place.

A file holds, little-endian: the blocks; the byte offset of every block (u64);
the end of every document in ids (u64); every document's identifier (i64) and
whether it has one (u8); then counts of blocks, documents and ids, the offset
of the index (u64 each) and the mark ``TOKPFOR1``. A block is its minimum
(u32), width (u32) and exception count (u32), the packed words (u64), and the
positions (u16) and differences (u32) of the exceptions.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import WordMemory, materialise, ship_package, with_row_keys
from tributary.session import run_folder

BLOCK = 1024
MARK = b"TOKPFOR1"
#: Share of a block's ids that its width must hold.
KEPT = 0.9
#: Blocks packed or unpacked together.
MANY = 512


def pack_bits(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 numbers below 2**width as rows of ``width`` 64-bit words."""
    columns = np.ascontiguousarray(rows.T, np.uint64)
    words = np.zeros((width, len(rows)), np.uint64)
    for i in range(64 if width else 0):
        at, shift = divmod(i * width, 64)
        words[at] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[at + 1] |= columns[i] >> np.uint64(64 - shift)
    return words.T


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """Inverse of ``pack_bits``."""
    rows = np.zeros((64, len(words)), np.uint64)
    columns = np.ascontiguousarray(words.T)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        at, shift = divmod(i * width, 64)
        rows[i] = columns[at] >> np.uint64(shift)
        if shift + width > 64:
            rows[i] |= columns[at + 1] << np.uint64(64 - shift)
        rows[i] &= mask
    return rows.T


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of 1024 ids (``ids`` has a multiple of that) in their stored form."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    holds = np.partition(rest, int(BLOCK * KEPT) - 1, axis=1)[:, int(BLOCK * KEPT) - 1]
    widths = np.ceil(np.log2(holds.astype(np.float64) + 1)).astype(int)
    made: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        over = rest[own] >> width if width < 32 else np.zeros_like(rest[own])
        kept = np.where(over > 0, 0, rest[own])
        packed = np.ascontiguousarray(pack_bits(kept.reshape(-1, 64), width)).reshape(len(own), -1).astype("<u8")
        for i, block in enumerate(own.tolist()):
            places = np.flatnonzero(over[i])
            head = np.array([least[block], width, len(places)], "<u4")
            made[block] = b"".join([head.tobytes(), packed[i].tobytes(), places.astype("<u2").tobytes(),
                                    rest[block][places].astype("<u4").tobytes()])
    return made


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """Inverse of ``encode_blocks``."""
    heads = [np.frombuffer(b, "<u4", 3) for b in blocks]
    ids = np.zeros((len(blocks), BLOCK), np.uint32)
    widths = np.array([int(h[1]) for h in heads])
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        words = np.array([np.frombuffer(blocks[i], "<u8", BLOCK // 64 * width, 12) for i in own], np.uint64)
        ids[own] = unpack_bits(words.reshape(-1, width), width).reshape(-1, BLOCK) if width else 0
    for i, (block, head) in enumerate(zip(blocks, heads)):
        after = 12 + BLOCK // 8 * int(head[1])
        places = np.frombuffer(block, "<u2", int(head[2]), after)
        ids[i, places] = np.frombuffer(block, "<u4", int(head[2]), after + 2 * len(places))
        ids[i] += head[0]
    return ids.reshape(-1)


class TokenWriter:
    """Writes documents' ids to one file; at most ``MANY`` blocks wait in memory, besides the document at hand."""

    def __init__(self, sink):
        self.sink, self.waiting, self.held = sink, [], 0
        self.starts, self.ends, self.names = [0], [], []

    def add(self, name: int | None, ids: bytes) -> None:
        """Add a document by its identifier and its little-endian 32-bit ids."""
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids) // 4)
        self.names.append(name)
        if self.held >= BLOCK * MANY:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, count, BLOCK * MANY):
            for block in encode_blocks(ids[at:min(count, at + BLOCK * MANY)]):
                self.sink.write(block)
                self.starts.append(self.starts[-1] + len(block))
        self.waiting, self.held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> int:
        """Write the last block, filled up with its last id, and the index; returns the number of ids."""
        if self.held:
            filler = self.waiting[-1][-4:]
            self.waiting.append(filler * (-self.held % BLOCK))
            self._write(self.held + -self.held % BLOCK)
        total = self.ends[-1] if self.ends else 0
        named = [n is not None for n in self.names]
        self.sink.write(np.array(self.starts, "<u8").tobytes() + np.array(self.ends, "<u8").tobytes()
                        + np.array([n or 0 for n in self.names], "<i8").tobytes() + np.array(named, "u1").tobytes())
        self.sink.write(np.array([len(self.starts) - 1, len(self.ends), total, self.starts[-1]], "<u8").tobytes() + MARK)
        return total


class TokenFile:
    """Reads a token file written by ``TokenWriter``."""

    def __init__(self, source):
        self.source = source
        tail = self._read(source.size() - 40, 40)
        if tail[32:] != MARK:
            raise ValueError("not a token file")
        blocks, docs, self.total, index = (int(x) for x in np.frombuffer(tail, "<u8", 4))
        data = self._read(index, 8 * (blocks + 1) + 17 * docs)
        self.starts = np.frombuffer(data, "<u8", blocks + 1).astype(np.int64)
        self.ends = np.frombuffer(data, "<u8", docs, 8 * (blocks + 1)).astype(np.int64)
        names = np.frombuffer(data, "<i8", docs, 8 * (blocks + 1 + docs)).tolist()
        named = np.frombuffer(data, "u1", docs, 8 * (blocks + 1 + 2 * docs)).tolist()
        self.names = [n if known else None for n, known in zip(names, named)]

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at places ``start`` to ``end``, from the blocks that hold them."""
        first, last = start // BLOCK, -(-end // BLOCK)
        if start >= end:
            return np.zeros(0, np.uint32)
        data, base = self._read(int(self.starts[first]), int(self.starts[last] - self.starts[first])), self.starts[first]
        cut = [data[a - base:b - base] for a, b in zip(self.starts[first:last], self.starts[first + 1:last + 1])]
        return decode_blocks(cut)[start - first * BLOCK:end - first * BLOCK]

    def documents(self):
        """Every document's (identifier, start, ids), reading many blocks at a time."""
        begin, held, start = 0, np.zeros(0, np.uint32), 0
        for name, end in zip(self.names, self.ends.tolist()):
            if end > begin + len(held):
                upto = min(self.total, max(end, start + BLOCK * MANY))
                begin, held = start, self.ids(start, upto)
            yield name, start, held[start - begin:end - begin]
            start = end


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordMemory:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(word: bytes) -> bytes:
        return np.array(tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    return WordMemory(encode)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 1, doc_id: str = "doc_id",
                      text: str = "text", stored_order: bool = False) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write token files in ascending order of ``doc_id``.

    With ``stored_order`` the documents keep the order in which they are
    stored instead: by file, and by position in the file.

    Returns one row per file: ``part`` (files in order), ``path``, ``n_docs``
    and ``n_ids``. These rows name the files that count: a task that was run
    twice leaves a file that none of them names.

    The tokenizer must treat words that white space separates independently,
    as those with a word pattern do; each word is encoded once and remembered.
    Identifiers are integers; documents without one come first. Null texts are
    empty and consist of the end id; repeated rows are written each.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        context = TaskContext.get()
        path = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.tok"
        ids_of = _word_ids(shared.value).__getitem__
        with store.open_output_stream(f"{base}/{path}") as sink:
            writer = TokenWriter(sink)
            for batch in batches:
                for name, body in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    writer.add(name, b"".join(map(ids_of, body.as_py().split())) + end)
            total = writer.close()
        yield pa.RecordBatch.from_pylist([{
            "part": context.partitionId(), "path": path, "n_docs": len(writer.ends), "n_ids": total}])

    columns = [F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
               F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text")]
    if stored_order:
        # Part numbers have five digits or more, so a longer file name is a later one.
        ordered = with_row_keys(docs, "_stored").select(*columns, "_stored").orderBy(
            F.length("_stored.file"), "_stored.file", "_stored.at").select("doc_id", "text")
    else:
        ordered = docs.select(*columns).orderBy("doc_id")
    return materialise(ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_ids bigint"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document in the files: ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts over all files."""
    ship_package(files.sparkSession)

    def read(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with store.open_input_file(f"{base}/{path}") as source:
                    rows = [(name, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for name, start, ids in TokenFile(source).documents()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.where("n_docs > 0").select("path", F.coalesce(before, F.lit(0)).cast("bigint").alias("before"))
    spread = placed.repartition(max(1, files.count()))  # a file per task
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(docs: DataFrame, tokenizer_json: str, end_id: int = 1, doc_id: str = "doc_id",
                text: str = "text", stored_order: bool = False) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder, and return what a reader finds in them."""
    folder = run_folder(docs.sparkSession, "tokens")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    return read_token_files(write_token_files(
        docs, tokenizer_json, folder, end_id, doc_id, text, stored_order), folder)
