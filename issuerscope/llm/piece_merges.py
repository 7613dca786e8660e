"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text's symbols are merged pair by pair from an agenda ordered by score, then
position.  Merges never cross a line break, the start of a word or the border
between letters and other characters, as no piece spans them; so each distinct
run of letters or signs is encoded once per worker.  For every
Arrow batch, the words met for the first time are also encoded and decoded by
the sentencepiece library, and any difference stops the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import keyed_text, read_table, tokenizer_file

SPACE = "▁"  # how pieces write a space
LETTER = r"[^\W\d_²]"  # vocabularies join the raised two with signs
CHUNKS = re.compile(rf"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{LETTER})[^{SPACE}\n])+|{SPACE}+|\n")
#: Characters split into words at a time, and words kept per worker; both bound memory.
SLICE_CHARS = 1 << 20
MOST_WORDS = 900_000


class PieceCodec:
    """Encodes and decodes with the vocabulary of a sentencepiece BPE model."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        if any(len(CHUNKS.findall(self.pieces[i])) > 1 for i in plain):
            raise ValueError("a piece of this vocabulary spans a word start, a line break or the end of a run of letters")
        self.ids = {self.pieces[i]: i for i in plain}
        rank = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in plain}, reverse=True))}
        self.rank = {self.pieces[i]: rank[lib.get_score(i)] for i in plain}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.spelling = [b"" if lib.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in self.byte_ids.items():
            self.spelling[i] = bytes([byte])
        self.known: dict[str, bytes] = {}

    def merge(self, chunk: str) -> list[int]:
        """Ids of normalised text: the best-scored adjacent pair merges first, the leftmost of equals."""
        symbols, rank = list(chunk), self.rank
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank[pair], i, len(pair)) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in rank]
        heapify(agenda)
        while agenda:
            _, left, length = heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has merged otherwise meanwhile
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (pair := symbols[left] + symbols[right]) in rank:
                    heappush(agenda, (rank[pair], left, len(pair)))
            if (first := before[left]) >= 0 and (pair := symbols[first] + symbols[left]) in rank:
                heappush(agenda, (rank[pair], first, len(pair)))
        out = []
        for symbol in symbols:
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif symbol:
                out += [self.byte_ids[b] for b in symbol.encode()]
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the space that encoding puts first."""
        return b"".join(map(self.spelling.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")

    def learn(self, chunks: set[str]) -> None:
        """Encode words not met before and hold the result against the library's."""
        new = [c for c in chunks if c not in self.known]
        # After a line break, which merges with nothing, a word stands as it does within a text.
        lead = self.merge(SPACE) + self.merge("\n")
        ids = [self.merge(c) for c in new]
        expected = self.library.encode(["\n" + c.replace(SPACE, " ") for c in new], num_threads=1)
        for chunk, own, theirs, text in zip(new, ids, expected, self.library.decode(expected, num_threads=1)):
            if lead + own != theirs or self.decode(theirs) != text:
                raise AssertionError(f"{chunk!r} is encoded or decoded otherwise than by the library")
        self.known.update(zip(new, (np.array(i, dtype="<i4").tobytes() for i in ids)))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        chunks = [CHUNKS.findall(self.library.normalize(t)) for t in texts]
        self.learn(set().union(*chunks))
        for parts in chunks:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype="<i4")
        while len(self.known) > MOST_WORDS:
            self.known.popitem()  # the latest: frequent words came early


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``(doc_id, ids, decoded)``.

    ``model`` is the content of a sentencepiece model of type BPE.  Null and
    empty texts have no ids and decode to the empty text.  Equal rows give
    equal rows.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            begin, held = 0, 0
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1).cast(pa.binary())]
            for end, size in enumerate(sizes, 1):
                held += size
                if held < SLICE_CHARS and end < len(sizes):
                    continue
                part = batch.slice(begin, end - begin)
                begin, held = end, 0
                ids = list(own.encode_all(part.column(1).to_pylist()))
                offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
                texts = pa.array([own.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), texts],
                    ["doc_id", "ids", "decoded"])

    return keyed_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(read_table(spark, folder, "documents"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", "ids").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
