"""The stages that prepare a corpus, on small made-up documents."""

import random
import tempfile

import corpus_pipeline
from issuerscope.llm.common import saved
from issuerscope.llm.exact_dedup import exact_duplicates
from issuerscope.llm.language import document_languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """``rows`` of id, text and language as a table of documents."""
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_documents_without_labels_stay(spark):
    docs = documents(spark, [(1, "the house and water", None), (2, "это дом", None), (3, "12 34", None), (4, None, None)])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_repeated_and_missing_ids(spark):
    # Made-up sentences and addresses.
    text = {name: f"{name} the house and water of this with that, write to {name}@mail.example about {name} {name}s and more {name}"
            for name in ("ant", "bee", "cat", "dog", "eel")}
    text["odd"] = "12 34"
    rows = [(1, "ant"), (1, "ant"), (1, "bee"), (2, "bee"), (3, "cat"), (3, "odd"), (None, "dog"), (None, "dog"), (None, "eel")]
    docs = documents(spark, [(i, text[name], "en") for i, name in rows])
    sizes = sorted((r.doc_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert sizes == [(0, 1, True), (0, 2, False), (0, 2, True), (1, 2, False), (1, 2, False), (1, 2, True), (2, 2, True),
                     (3, 1, True), (3, 1, True)]
    folder = tempfile.mkdtemp(prefix="documents-")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
    left = sorted((r.doc_id or 0, r.text.split()[0], "[EMAIL]" in r.text, r.n_chars == len(r.text)) for r in docs.collect())
    assert left == [(0, "dog", True, True), (0, "eel", True, True), (1, "ant", True, True), (2, "bee", True, True), (3, "cat", True, True)]
    lengths = corpus_pipeline.run(spark, folder).select("doc_id", "doc_tokens").distinct().collect()
    assert {r.doc_id for r in lengths} == {None, 1, 2, 3}


def test_columns_of_their_own_stay_as_they_are(spark):
    # Made-up addresses.
    rows = [(1, "the house and water", "en", "web", "a"), (2, "the house and water", "en", "web", "b"),
            (3, "write to ant@mail.example now", "en", "web", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_key string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "stage")
    assert {tuple(r) for r in docs.collect()} == {rows[1], (3, "write to [EMAIL] now", "en", "web", "c")}


def test_texts_in_other_languages_go(spark):
    pick = random.Random(6)
    say = {"en": "the house and water of this with that", "fr": "la maison et eau de avec pas une"}
    rows = [(i, " ".join(pick.choices(say[lang].split(), k=30)), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    known = {i for i, *_ in rows} | {200, 201}
    rows += [(200, " ".join(pick.choices(say["en"].split(), k=30)), None), (201, f"{say['en']} {say['fr']}", None),
             (300, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", None),
             (301, "Все люди рождаются свободными и равными в своем достоинстве и правах.", None),
             (302, "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。", None),
             (303, "".join(pick.choices("abcdefghijklmnopqrstuvwxyz  ", k=200)), None)]
    docs = documents(spark, rows)
    assert {r.doc_id for r in document_languages(docs).where("language = 'und'").collect()} == {300, 301, 302, 303}
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == known
