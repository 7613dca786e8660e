"""Deduplication, personal data, fingerprints, languages, toxicity and archives
on small made-up rows, against brute force or known answers."""

import hashlib
import io
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from issuerscope.llm.exact_dedup import exact_duplicates
from issuerscope.llm.fingerprints import edit_resistance, fingerprints, in_order, likeness, with_next
from issuerscope.llm.language import document_languages
from issuerscope.llm.near_dedup import near_duplicates
from issuerscope.llm.personal_data import find_personal_data, listed, masked
from issuerscope.llm.toxicity import score_toxicity
from issuerscope.llm.warc import inflate, normalise_archives, read_archives, split_records, with_first_page, write_archives
from issuerscope.session import folder_uri, run_folder

SCHEMA = "doc_id long, text string, kept string, digest string"


def table(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_exact_duplicates(spark):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table(spark, ["a", None, "a", "", "A", "a"])).collect()}
    assert found == {0: (5, 3, False), 2: (5, 3, False), 5: (5, 3, True), 1: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True)}
    assert exact_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(4)
    base = [[f"w{pick.randint(0, 400)}" for _ in range(60)] for _ in range(8)]
    texts = [None, "", " \n", "one two", "ONE\ttwo", "x"]
    for _ in range(150):  # chains of edits, some of them just above or below the limit
        words = list(pick.choice(base))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(60)] = f"v{pick.randint(0, 9)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, a in enumerate(sets):
            root[i] = min([root[i], *(root[j] for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b))])
        if root == before:
            break
    found = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_personal_data(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    texts = ["é a.b@c.de_x@y.org", "ip 1.2.3.4.5 and 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "+1 (555) 010-9999.", None, "1" * 20000, 'token = "0123456789abcdef0123456789abcdef01234567"']
    docs = table(spark, texts)
    found = find_personal_data(docs).select("doc_id", listed("fixed").alias("fixed"), "spans")
    rows = {r.doc_id: r for r in docs.select("doc_id", "text").join(found, "doc_id").select(
        "doc_id", "fixed", masked(F.coalesce("text", F.lit("")), F.col("spans")).alias("masked")).collect()}
    assert [rows[i].fixed for i in range(6)] == ["email:2:10,email:10:18", "ip:3:10", "card:5:24", "phone:0:17", "", ""]
    assert rows[0].masked == "é [EMAIL][EMAIL]" and rows[6].masked == 'token = "[SECRET]"' and rows[4].masked == ""


def plain_spans(text):
    """The spans of the fixed patterns, by ``re`` alone."""
    luhn = lambda digits: sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, holds) in enumerate(rules)
             for m in re.finditer(pattern, text) if holds(m[0])]
    return ",".join(name for *_, name in sorted(found))


def test_spans_of_long_texts_equal_a_plain_search(spark):
    pick = random.Random(3)
    # Invented addresses and numbers.
    makes = [lambda: f"é{pick.randrange(99)}@b.example", lambda: ".".join(str(pick.randrange(280)) for _ in range(4)), lambda: "4111-1111 11111111",
             lambda: f"+{pick.randrange(10**12)}", lambda: str(pick.randrange(10**6)), lambda: "\U0001f600 word"]
    texts = ["; ".join(pick.choice(makes)() for _ in range(n)) for n in (0, 1, 255, 256, 257, 700, 5000)]
    texts += ["; ".join(["1"] * n) for n in (255, 256, 257, 512, 20000)] + ["a@b.example", "x" * 5000 + " a@b.example"]
    found = {r.doc_id: r.fixed for r in find_personal_data(table(spark, texts)).select("doc_id", listed("fixed").alias("fixed")).collect()}
    assert found == dict(enumerate(map(plain_spans, texts)))


def test_announced_values_are_masked(spark):
    # Invented numbers and passwords.
    texts = {"SSN 123-45-6789": "SSN [SECRET]", "my passport number is C01X00T47, thanks": "my passport number is [SECRET], thanks",
             "PIN: 4711.": "PIN: [SECRET].", "password: hunter2": "password: [SECRET]", 'pwd = "swordfish"': 'pwd = "[SECRET]"',
             "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [SECRET] please",
             'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
             "the key features and account managers of 2023": "the key features and account managers of 2023"}
    found = find_personal_data(table(spark, texts), whole_rows=True)
    assert {r.text: r.masked for r in found.select("document.text", masked(F.col("document.text"), F.col("spans")).alias("masked")).collect()} == texts


def test_fingerprints_and_next_rows(spark):
    words = " ".join(f"w{i}" for i in range(200))
    docs = table(spark, [words, words, words[:400] + " other" * 70, "short", None])
    marks = fingerprints(docs)
    pairs = marks.alias("a").crossJoin(marks.select(F.col("doc_id").alias("other"), F.col("anchors").alias("theirs")))
    near = {(r.doc_id, r.other): r.near for r in pairs.select("doc_id", "other", likeness(F.col("anchors"), F.col("theirs")).alias("near")).collect()}
    assert near[0, 1] == near[4, 4] == 1 and 0.2 < near[0, 2] < 0.9 and near[0, 3] < 0.1
    ids = spark.range(5, 500, 7).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    follows = {r.doc_id: int(r["next"].text) for r in with_next(ids).collect()}
    order = sorted(follows)
    assert [follows[i] for i in order] == order[1:] + order[:1]
    far = ids.union(spark.createDataFrame([(1 << 60, str(1 << 60))], ids.schema))
    assert max(r["count"] for r in in_order(far).groupBy("block").count().collect()) < 20
    assert {r.doc_id: int(r["next"].text) for r in with_next(far).collect()} == follows | {order[-1]: 1 << 60, 1 << 60: order[0]}


def test_edited_copies_equal_a_plain_version(spark, tmp_path):
    texts = {5: ["one two three four", "five"], -2: ["é" * 9], None: [None], 1 << 60: ["", "a b c d e f g h i j k"]}
    rows = [(i, text, "x", "y") for i, group in texts.items() for text in group]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = edit_resistance(spark, str(tmp_path)).collect()
    ordered = sorted(((i, text or "") for i, text, *_ in rows), key=lambda r: (r[0] is not None, r))
    want = []
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), edited == text, after == text))
    key = lambda r: (r[0] is not None, *r[:3])
    assert sorted([(r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint == r.edited_fingerprint and r.near_edited == 1, r.near_next == 1)
                   for r in got], key=key) == sorted(want, key=key)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert edit_resistance(spark, f"{tmp_path}/none").count() == 0


def test_edited_texts_without_spaces_stay_near(spark):
    pick = random.Random(8)
    for letters, gap in (("".join(map(chr, range(0x4E00, 0x5200))), ""), (string.ascii_letters + ",", ""), ("abcdefgh", "\n"), ("abcdefgh", "\t")):
        text = gap.join("".join(pick.choices(letters, k=5)) for _ in range(80))
        other = gap.join("".join(pick.choices(letters, k=5)) for _ in range(80))
        marks = [r.anchors for r in fingerprints(table(spark, [text, text[:200] + other[200:], other])).orderBy("doc_id").collect()]
        near = [len({*marks[0]} & {*m}) / len({*marks[0]} | {*m}) for m in marks]
        assert near[0] == 1 and near[1] > 0.2 and near[2] < 0.1, (letters[:9], gap, near)


def test_languages_and_toxicity_on_held_out_rows(spark):
    pick = random.Random(5)
    say = {"en": "the house and water of this with that", "de": "das haus und wasser der mit nicht ein", "fr": "la maison et eau de avec pas une"}
    rows = [(i, " ".join(pick.choices(say[lang].split(), k=20)), lang if i % 9 else "en", "web")
            for i, lang in enumerate(list(say) * 40)] + [(900, None, None, None), (901, "12 34", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in document_languages(docs).collect()}
    assert all(found[i].language == lang for i, lang in enumerate(list(say) * 40))
    assert found[900].language == found[901].language == "und"
    texts = [(i, t + (" you idiot, stupid clown" if t and i % 5 == 0 else ""), i) for i, t, *_ in rows if t]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string, votes int"), known).collect()}
        assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(120))


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(7, "http://a.example/ä b", "é\r\n\r\nx"), (9, None, "é\r\n\r\nx"), (-3, "u", None)],
                                  "page_id long, url string, html string")
    root = folder_uri(run_folder(spark, "archives"))
    found = read_archives(normalise_archives(write_archives(with_first_page(pages), root), root), root).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (7, 7, "response", None), (9, 7, "revisit", 7), (-3, 0, "response", None)}
    with pytest.raises(ValueError):
        list(split_records([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"]))
    assert list(inflate(io.BytesIO(b""))) == []
