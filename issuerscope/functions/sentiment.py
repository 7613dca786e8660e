"""Rule-based headline sentiment in [-1, 1] from a token valence lexicon.

Follows the rules of Hutto and Gilbert, "VADER: A Parsimonious Rule-based
Model for Sentiment Analysis of Social Media Text" (ICWSM 2014): word
valence from the lexicon, booster words, negation within the three preceding
tokens, emphasis by capitals, contrast around "but", and emphasis by
exclamation and question marks; the sum is normalised with
``s / sqrt(s^2 + 15)``.

As a Spark job: titles are split into tokens, exploded into one row per token
with its position and its three preceding tokens, left-joined to the
(size-checked, broadcast) lexicon, adjusted by the rules and summed per
headline.  Headlines without a lexicon token score 0.  The lexicon is an
input table, not a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import broadcast_if_small

# Rule constants from the paper: booster step, all-caps emphasis, negation
# factor, normalisation constant, and the weights around "but".
BOOSTER_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_FACTOR = -0.74
NORM_ALPHA = 15.0
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MAX_QUESTIONS, MANY_QUESTIONS = 0.18, 3, 0.96
BOOSTER_DISTANCE = [1.0, 0.95, 0.9]  # weight of a booster 1, 2 or 3 tokens before the word

# Words that intensify the next sentiment word.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply",
    "enormously", "entirely", "especially", "exceptionally", "extremely", "fabulously", "greatly",
    "highly", "hugely", "incredibly", "intensely", "majorly", "more", "most", "particularly",
    "purely", "quite", "really", "remarkably", "so", "substantially", "thoroughly", "totally",
    "tremendously", "unbelievably", "unusually", "utterly", "very",
]
# Words that dampen the next sentiment word.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "kinda", "less", "little", "marginally", "occasionally",
    "partly", "scarcely", "slightly", "somewhat",
]
# Words that negate a sentiment word up to three tokens later.
NEGATIONS = [
    "aint", "arent", "cannot", "cant", "couldnt", "didnt", "doesnt", "dont", "hadnt", "hasnt",
    "havent", "isnt", "mightnt", "mustnt", "neither", "never", "no", "none", "nope", "nor", "not",
    "nothing", "nowhere", "shouldnt", "wasnt", "werent", "without", "wont", "wouldnt", "rarely",
    "seldom", "despite",
]


def _strip(tok: Column) -> Column:
    """Drop punctuation around a token."""
    return F.regexp_replace(tok, r"^[\p{Punct}\p{S}]+|[\p{Punct}\p{S}]+$", "")


def _is_caps(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def _negated(word: Column) -> Column:
    lw = F.regexp_replace(F.lower(word), "'", "")
    return lw.isin(NEGATIONS) | F.lower(word).contains("n't")


def score_titles(rows: DataFrame, keys: list[str], lexicon: DataFrame, title: str = "title",
                 out: str = "sentiment") -> DataFrame:
    """Add column ``out`` with the rule-based score of ``title`` to ``rows``
    (unique on ``keys``).

    Every row is exploded into its tokens (a row without tokens keeps one
    empty token), left-joined to the broadcast lexicon and summed back by the
    row's own columns.  The sum combines map-side, and when ``rows`` is already
    hash-partitioned by those columns (as a de-duplicated table is) the
    aggregation needs no further shuffle; there is no join back.
    """
    floats = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    group = [c for c in rows.columns if c not in floats]
    if not set(keys) <= set(group):
        raise ValueError("keys must not be floating-point columns")
    words = F.filter(F.transform(F.split(F.coalesce(F.col(title), F.lit("")), r"\s+"), _strip),
                     lambda w: F.length(w) > 1)
    base = rows.select(*rows.columns, words.alias("_w"))
    base = base.select(
        *rows.columns, "_w",
        (F.exists("_w", _is_caps) & F.exists("_w", lambda w: ~_is_caps(w))).alias("_capdiff"),
        F.array_position(F.transform("_w", F.lower), "but").alias("_but"))

    # One row per token with its three predecessors, so a row never carries
    # the whole token array of a long title.
    def token(w, i):
        prev = [F.when(i >= d, F.element_at(F.col("_w"), i + 1 - d)) for d in (1, 2, 3)]
        return F.struct(i.alias("i"), w.alias("tok"), prev[0].alias("p1"), prev[1].alias("p2"), prev[2].alias("p3"))

    tokens = (base.select(*rows.columns, "_capdiff", "_but", F.explode_outer(F.transform("_w", token)).alias("_t"))
              .select(*rows.columns, "_capdiff", "_but", F.col("_t.i").alias("_i"), F.col("_t.tok").alias("_tok"),
                      F.col("_t.p1").alias("_p1"), F.col("_t.p2").alias("_p2"), F.col("_t.p3").alias("_p3")))
    lex = lexicon.select(F.lower("token").alias("_lt"), F.col("valence").alias("_v"))
    lex_side, _ = broadcast_if_small(lex)
    hits = tokens.join(lex_side, F.lower(F.col("_tok")) == F.col("_lt"), "left")

    v = F.col("_v")
    sign = F.signum(v)
    cap = F.col("_capdiff")
    # All-caps emphasis of the word itself.
    v = v + F.when(cap & _is_caps(F.col("_tok")), sign * F.lit(CAPS_STEP)).otherwise(F.lit(0.0))
    # Boosters and negations among the three preceding tokens.
    booster_sum = F.lit(0.0)
    negations = F.lit(0)
    for d in (1, 2, 3):
        prev = F.col(f"_p{d}")
        lp = F.lower(prev)
        step = (F.when(lp.isin(BOOSTERS_UP), F.lit(BOOSTER_STEP))
                 .when(lp.isin(BOOSTERS_DOWN), F.lit(-BOOSTER_STEP)).otherwise(F.lit(0.0)))
        step = F.when((step != 0) & cap & _is_caps(prev), step + F.signum(step) * F.lit(CAPS_STEP)).otherwise(step)
        booster_sum = booster_sum + F.coalesce(step, F.lit(0.0)) * sign * F.lit(BOOSTER_DISTANCE[d - 1])
        negations = negations + F.when(F.coalesce(_negated(prev), F.lit(False)), 1).otherwise(0)
    v = v + booster_sum
    v = v * F.pow(F.lit(NEGATION_FACTOR), negations)
    # Contrast: the part before "but" is damped, the part after it stressed.
    but = F.col("_but")
    pos1 = F.col("_i") + 1
    v = (F.when((but > 0) & (pos1 < but), v * BEFORE_BUT)
          .when((but > 0) & (pos1 > but), v * AFTER_BUT).otherwise(v))
    summed = hits.groupBy(*group).agg(*[F.first(c).alias(c) for c in floats], F.sum(v).alias("_sum"))

    bangs = F.least(F.length(title) - F.length(F.regexp_replace(title, "!", "")), F.lit(MAX_EXCLAMATIONS))
    quests = F.length(title) - F.length(F.regexp_replace(title, r"\?", ""))
    q_amp = (F.when(quests > MAX_QUESTIONS, F.lit(MANY_QUESTIONS))
              .when(quests > 1, quests * F.lit(QUESTION_STEP)).otherwise(F.lit(0.0)))
    emphasis = F.coalesce(bangs * F.lit(EXCLAMATION_STEP) + q_amp, F.lit(0.0))
    s = F.coalesce(F.col("_sum"), F.lit(0.0))
    s = s + F.signum(s) * emphasis
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(NORM_ALPHA))))
    return summed.select(*rows.columns, compound.alias(out))
