"""Pack documents into fixed token windows by best-fit decreasing.

Each task packs the documents it reads, so no text or token crosses the
network and the work grows with the number of tasks.  Documents of a window or
more are first cut into full windows.  What remains of each document goes,
longest first, into the open window with the least sufficient room, found in a
segment tree indexed by remaining room.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.byte_pairs import encoder
from issuerscope.llm.common import keyed_text, read_table, tokenizer_file

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
#: Tokens that a task packs at a time; bounds its memory at about 100 MB.
BLOCK_TOKENS = 1 << 23
Piece = tuple[int, int, int]  # document, first token, number of tokens


class OpenWindows:
    """Open windows by remaining room, as counts in a segment tree."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self.by_room[room].append(number)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.by_room[room].pop()


def cut(pieces: Iterable[Piece], window: int) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them at every ``window`` tokens.  The
    tokens left over become windows of powers of two, which need no padding."""
    row, room = [], window
    for doc, start, length in pieces:
        while length:
            part = min(length, room)
            row.append((doc, start, part))
            start, length, room = start + part, length - part, room - part
            if not room:
                yield row
                row, room = [], window
    left = window - room
    if left:
        size = 1 << (left.bit_length() - 1)
        yield from ([row] if left == size else cut(row, size))


def pack(lengths: list[int], window: int = 2048, slack: int | None = None) -> list[list[Piece]]:
    """Windows of pieces for documents of these token counts.

    Windows that best fit leaves with more than ``slack`` free tokens (default:
    a 64th of a window), as happens when many documents share one length, are
    laid end to end and cut instead.
    """
    slack = window // 64 if slack is None else slack
    full = [[(doc, start, window)] for doc, n in enumerate(lengths) for start in range(0, n - window + 1, window)]
    rest = sorted(((n % window, doc) for doc, n in enumerate(lengths) if n % window), key=lambda x: (-x[0], x[1]))
    windows: list[list[Piece]] = []
    rooms: list[int] = []
    open_windows = OpenWindows(window)
    for length, doc in rest:
        found = open_windows.take_tightest(length)
        if found is None:
            found = window, len(windows)
            windows.append([])
            rooms.append(window)
        room, number = found
        windows[number].append((doc, lengths[doc] - length, length))
        rooms[number] = room - length
        if room > length:
            open_windows.put(room - length, number)
    tight = [w for w, room in zip(windows, rooms) if room <= slack]
    loose = [piece for w, room in zip(windows, rooms) if room > slack for piece in w]
    return full + tight + list(cut(loose, window))


def pack_documents(docs: DataFrame, tokenizer: bytes, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` file with a byte-level BPE
    vocabulary; ``end_id`` follows each document.  One row per piece: its
    document and place there (``start``, ``length``), its sequence and offset
    there, and its token ids as little-endian unsigned 32-bit numbers.

    Null and empty texts are the end id alone.  Equal rows are packed each on
    its own.  An empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, used = encoder(tokenizer).encode, TaskContext.get().partitionId() << 33
        keys, tokens, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal used
            rows, size = [], 0
            for sequence in pack([len(t) // 4 for t in tokens], window):
                offset = 0
                for doc, start, length in sequence:
                    rows.append((keys[doc], start, length, len(tokens[doc]) // 4, used, offset,
                                 tokens[doc][4 * start:4 * (start + length)]))
                    offset += length
                used, size = used + 1, size + offset
                if size > 1 << 21:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)
            keys.clear()
            tokens.clear()

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                tokens.append(encode(text.as_py()) + end)
                held += len(tokens[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from flush()
                    held = 0
        yield from flush()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return keyed_text(docs, id_col, text_col).mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
