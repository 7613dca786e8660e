"""Rule-based title scores.  Titles and lexicon are made up for the tests."""

from issuerscope.functions.sentiment import score_titles

LEXICON = [("gain", 1.9), ("loss", -2.0), ("crash", -2.6), ("good", 1.9)]


def score(spark, titles):
    rows = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    out = {r.id: r.sentiment for r in score_titles(rows, ["id"], lex).collect()}
    return [out[i] for i in range(len(titles))]


def test_rules_move_scores_the_expected_way(spark):
    plain, boosted, negated, caps, bang, none, mixed = score(spark, [
        "Acme gain", "Acme extremely gain", "Acme not gain", "Acme GAIN today", "Acme gain!!", "Acme update",
        "Acme gain but crash"])
    assert 0 < plain < boosted < 1
    assert negated < 0
    assert caps > plain
    assert bang > plain
    assert none == 0.0
    assert mixed < 0


def test_scores_stay_in_range_and_keep_every_row(spark):
    titles = ["good " * 200, "crash " * 200, None, "", "!!!"]
    out = score(spark, titles)
    assert len(out) == 5 and all(-1.0 <= s <= 1.0 for s in out)
    assert out[2] == out[3] == out[4] == 0.0
