"""Word-piece token counts in one pass over the text.

Greedy longest-match segmentation of a word needs no backtracking if each node
of the vocabulary's trie knows where to go on when the next character does not
fit (its failure link) and how many whole tokens that step leaves behind.  Only
those numbers are added up; no piece is ever built.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from issuerscope.llm.common import keyed_text, read_table, tokenizer_file

UNITS = re.compile(r"\w+|[^\w\s]")
MOST_WORDS = 400_000
START, INSIDE = 0, 1  # trie roots of pieces that begin a word and of those that go on


class LongestMatch(dict):
    """Counts greedy longest-match tokens of words; the mapping keeps words already counted.

    ``begin`` holds the pieces that start a word, ``inside`` those that continue
    one.  A word that the pieces cannot cover counts as one unknown token.

    An empty piece in ``begin`` stands for the bare space: a word that no other
    piece begins is that token and pieces from ``inside``.  Each character that
    no piece covers is then one unknown token.  The space joins a first character
    that no piece begins with.
    """

    def __init__(self, begin: Iterable[str], inside: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}, {}]
        begin = set(begin)
        self.bare_space = "" in begin
        whole = set()
        for root, pieces in ((START, begin), (INSIDE, inside)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = self.next[node][c]
                if node != root:
                    whole.add(node)
        self._link(whole)

    def _link(self, whole: set[int]) -> None:
        """Breadth first, so that a node's failure target is linked before it."""
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if self.bare_space:
            self.fail[START], self.popped[START] = INSIDE, 1
        level = [START, INSIDE]
        while level:
            for parent in level:
                for c, node in self.next[parent].items():
                    if node in whole:
                        self.fail[node], self.popped[node] = INSIDE, 1
                        continue
                    back, count = self.fail[parent], self.popped[parent]
                    while back is not None and c not in self.next[back]:
                        count += self.popped[back]
                        back = self.fail[back]
                    if back is not None:
                        self.fail[node], self.popped[node] = self.next[back][c], count
                    elif self.bare_space:
                        self.fail[node], self.popped[node] = INSIDE, count + (parent != START)
            level = [node for parent in level for node in self.next[parent].values()]

    def count(self, word: str) -> int:
        node, tokens = START, 0
        for at, c in enumerate(word):
            while (step := self.next[node].get(c)) is None:
                tokens += self.popped[node]
                node = self.fail[node]
                if node is None:
                    if not self.bare_space:
                        return 1
                    tokens, step = tokens + (at > 0), INSIDE
                    break
            node = step
        while node != INSIDE:
            tokens += self.popped[node]
            node = self.fail[node]
            if node is None:
                return 1
        return tokens

    def __missing__(self, word: str) -> int:
        tokens = self.count(word)
        if len(self) < MOST_WORDS:
            self[word] = tokens
        return tokens


@lru_cache(maxsize=2)
def matcher(model: bytes) -> LongestMatch:
    """The pieces of a sentencepiece vocabulary: those after a space begin words."""
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())
              if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
    return LongestMatch((p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if p[0] != "▁"))


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy word-piece tokens of every text: ``(doc_id, n_words, n_tokens)``.

    A word is a run of letters, digits and underscores, or one other visible
    character.  Null, empty and blank texts count 0.  Equal rows give equal
    rows.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = matcher(model).__getitem__
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                units = [UNITS.findall(line) for line in text.as_py().splitlines()]
                words.append(sum(map(len, units)))
                tokens.append(sum(sum(map(tokens_of, line)) for line in units))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    return keyed_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, for budgeting a training run before tokenizing it."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
