"""Token counts, packing and piece encoding against the public libraries."""

import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, models

from issuerscope.llm.byte_pairs import ByteEncoder
from issuerscope.llm.common import tokenizer_file
from issuerscope.llm.packing import pack, pack_documents
from issuerscope.llm.piece_merges import PieceCodec, encode_pieces
from issuerscope.llm.token_counts import LongestMatch, count_tokens, matcher

# Invented texts with odd spacing, scripts and control characters.
ODD = ["", " ", "it's  12\n\n x", "▁ a▁", "né à ß €5 — “q”", "中文 テスト 😀", "a" * 3000, "\x00\t", "x <|endoftext|> y"]


def odd_texts(count=300):
    pick = random.Random(1)
    return ODD + ["".join(pick.choice(" ▁\n\tabé中😀 the'") for _ in range(pick.randint(0, 30))) for _ in range(count)]


def test_byte_pairs_equal_the_library():
    encoder = ByteEncoder(tokenizer_file("byte_bpe_50k.json"))
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library():
    model = tokenizer_file("piece_bpe_32k.model")
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode_all(texts)):
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids.tolist()) == library.decode(library.encode(text))


def test_longest_match_equals_word_piece():
    pick = random.Random(2)
    word = lambda letters, most: "".join(pick.choice(letters) for _ in range(pick.randint(1, most)))
    for _ in range(500):
        begin, inside = [{word("abc", 5) for _ in range(pick.randint(0, 8))} for _ in range(2)]
        names = ["[UNK]", *begin, *("##" + p for p in inside)]
        library = Tokenizer(models.WordPiece({p: i for i, p in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=999))
        counter = LongestMatch(begin, inside)
        for text in (word("abc", 12), word("abcd", 12)):
            assert counter.count(text) == len(library.encode(text).ids)


def greedy(word, begin, inside):
    """Longest pieces from the left, a space being the empty piece of ``begin``.
    It joins a first character that no piece begins with."""
    at, tokens, pieces = 0, 0, begin
    while at < len(word) or pieces is begin:
        size = max((n for n in range(len(word) - at + 1) if word[at:at + n] in pieces), default=None)
        if size is None or (pieces is begin and size == 0 and not any(p[0] == word[0] for p in inside)):
            size = 1
        at, tokens, pieces = at + size, tokens + 1, inside
    return tokens


def test_bare_space_begins_words_that_no_piece_begins():
    pick = random.Random(7)
    word = lambda letters, most: "".join(pick.choice(letters) for _ in range(pick.randint(1, most)))
    for _ in range(500):
        begin, inside = [{word("abc", 5) for _ in range(pick.randint(0, 8))} for _ in range(2)]
        counter = LongestMatch(begin | {""}, inside)
        for text in (word("abc", 12), word("abcd", 12)):
            assert counter.count(text) == greedy(text, begin | {""}, inside), (text, begin, inside)
    counter = matcher(tokenizer_file("piece_bpe_32k.model"))
    assert counter.count("0123456789abcdef0123456789abcdef01234567") > 20  # a made-up key
    assert counter.count("中文") > 1 and counter.count("ñandú") > 1 and counter.count("the") == 1


def test_packing_keeps_every_token_once_with_little_padding():
    pick = random.Random(3)
    for lengths in ([pick.randint(1, 5000) for _ in range(2000)], [1100] * 999, [1], [2048, 4096], []):
        windows = pack(lengths)
        sizes = [sum(n for _, _, n in w) for w in windows]
        assert sum(sizes) == sum(lengths) and all(0 < s <= 2048 for s in sizes)
        assert sum(2048 - s for s in sizes if s & (s - 1)) <= 0.01 * sum(lengths)
        pieces = sorted(p for w in windows for p in w)
        ends = {}
        for doc, start, length in pieces:
            assert start == ends.get(doc, 0)
            ends[doc] = start + length
        assert ends == dict(enumerate(lengths))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "one two", "y"), (3, "one two", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted((p.doc_id, p.doc_tokens) for p in pieces)[:2] == [(1, 1), (2, 1)] and sum(p.length for p in pieces) == 8
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert [(r.doc_id, r.decoded) for r in encoded] == [(1, ""), (2, ""), (3, "one two"), (3, "one two")]
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert [r.n_words for r in counted] == [0, 0, 2, 2]
    for run in (pack_documents, encode_pieces, count_tokens):
        name = "byte_bpe_50k.json" if run is pack_documents else "piece_bpe_32k.model"
        assert run(docs.limit(0), tokenizer_file(name)).count() == 0
