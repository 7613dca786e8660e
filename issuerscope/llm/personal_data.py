"""Find and mask personal data by weak supervision.

E-mail addresses, IP, card and phone numbers follow fixed patterns and always
count.  Further candidates are unusual tokens, such as access keys or mistyped
card numbers, and shorter or grouped values that a word such as "PIN" announces.
Patterns, a word list and the context vote on each candidate;
expectation-maximisation estimates how reliable the voters are, and a linear
classifier trained on the resulting labels decides.

Everything here is DataFrame code: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, text_or_empty
from issuerscope.llm.label_model import fit_linear, posterior_labels

# The fixed patterns.  Possessive quantifiers and the look-behinds keep long
# runs of letters or digits linear; they change no match.
NAME = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{NAME})){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without this have no match, and are not searched further.
NEEDS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]", "secret": "[0-9]|(?i:pass|pwd|secret)"}
#: Further candidates: long tokens of letters, digits and signs as keys have them, with a digit.
CANDIDATE = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
# Words that announce something secret or personal.
ANNOUNCING = ("token|secret|password|passwd|pwd|api[_ -]?key|key|auth|credential|bearer|login|pin|iban|account|konto"
              "|cuenta|compte|passport|ssn")
#: An announcing word with what may stand between it and the value.
ANNOUNCED = (rf"(?i:\b(?:{ANNOUNCING})\b(?:[^A-Za-z0-9]{{1,3}}(?:number|code|no|nr)\b)?(?:[^A-Za-z0-9]{{1,3}}is\b)?)"
             "[^A-Za-z0-9]{1,6}")
#: Announced values: account numbers in groups, digits in groups, and words with a digit.
VALUE = ("(?:[A-Z]{2}[0-9]{2}(?:[ -][A-Z0-9]{4}){2,7}(?:[ -][A-Z0-9]{1,3})?(?![A-Za-z0-9])|[0-9]++(?:[ -][0-9]++)++(?![A-Za-z0-9])"
         r"|(?![a-z]++://)[A-Za-z0-9!@#$%^&*+][^\s\"'<>,;]{2,}[^\s\"'<>,;.:)?])")
#: Passwords need no digit where a sign assigns them.
ASSIGNED = (r"(?<=[=:][ \"']{0,2})(?<=(?i:\b(?:password|passwd|pwd|secret))[ \"']{0,2}[=:][ \"']{0,2})"
            r"[A-Za-z0-9!@#$%^&*+][^\s\"'<>,;]{2,}[^\s\"'<>,;.:)?]")
# The looks back come after cheaper conditions that few words meet.
CANDIDATES = rf"(?<![A-Za-z0-9])(?:(?=[^\s\"'<>,;0-9]*+[0-9])(?<={ANNOUNCED}){VALUE}|{ASSIGNED})|{CANDIDATE}"
#: Characters before a candidate that count as its context.
CONTEXT = 24


#: Matches that are placed in one fold; each step of a fold copies what it has gathered.
FOLDED_MATCHES = 256


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), result)[0]


def spans(text: Column, pattern: str, needs: str) -> Column:
    """Matches of a pattern with their places: ``array<struct<start, value>>``, in code points.

    They are placed in blocks, and the blocks then moved to where they begin."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, value: string>>)").alias("out"))
    # The gap after the last match has no value.
    placed = lambda block: F.aggregate(block, start, lambda done, m: F.struct(
        (done["at"] + m["gap"] + F.coalesce(F.char_length(m["value"]), F.lit(0))).alias("at"),
        F.when(m["value"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(
            F.struct((done["at"] + m["gap"]).alias("start"), m["value"].alias("value"))))).alias("out")))
    blocks = given(found, lambda all_found: F.transform(
        F.sequence(F.lit(1), F.size(all_found), F.lit(FOLDED_MATCHES)), lambda first: placed(F.slice(all_found, first, FOLDED_MATCHES))))
    begins = lambda done: F.aggregate(done, F.expr("array(0)"), lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + block["at"])))
    moved = lambda block, begin: F.transform(block["out"], lambda m: F.struct((m["start"] + begin).alias("start"), m["value"].alias("value")))
    matches = given(blocks, lambda done: F.flatten(F.zip_with(done, F.slice(begins(done), F.lit(1), F.size(done)), moved)))
    return F.when(text.rlike(needs), matches).otherwise(F.expr("CAST(array() AS array<struct<start: int, value: string>>)"))


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if that has two digits."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def spans_of(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(spans(text, PATTERNS[kind], NEEDS[kind]), lambda m: is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: as_span(m, rank, kind))


def fixed_spans(text: Column) -> Column:
    """The spans of the fixed patterns, by start, then kind as listed."""
    return F.array_sort(F.concat(*[spans_of(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def as_span(match: Column, rank: int, kind: str) -> Column:
    stop = match["start"] + F.char_length(match["value"])
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"))


def votes(value: Column, before: Column) -> Column:
    """What speaks for a candidate being personal or secret, as a string of 0 and 1."""
    voters = [
        value.rlike("^[0-9a-fA-F]{24,}$"),
        value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9].*[0-9].*[0-9]"),
        F.length(F.regexp_replace(value, "[^0-9]", "")) * 4 > F.length(value),
        value.rlike("^[0-9-]{14,23}$"),
        before.rlike(f"{ANNOUNCED}$"),
        before.rlike("[=:][ \"']*$"),
    ]
    return F.concat(*[v.cast("int").cast("string") for v in voters])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       whole_rows: bool = False) -> DataFrame:
    """``(doc_id, fixed, spans)``: the spans of the fixed patterns, and all spans.

    With ``whole_rows``, ``document`` holds the row that the spans belong to.

    A span has its start and stop in code points and its kind; those the
    classifier adds are of kind ``secret`` and overlap no fixed one.  Null and
    empty texts have no spans.  A repeated row counts once for the classifier.
    An empty table gives no rows.
    """
    carried = ["document"] if whole_rows else []
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"),
                        *[F.struct(*docs.columns).alias(name) for name in carried])
    text = F.col("text")
    before = lambda m: F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
    further = F.transform(spans(text, CANDIDATES, NEEDS["secret"]), lambda m: F.struct(
        m["start"].alias("start"), m["value"].alias("value"), votes(m["value"], before(m)).alias("votes")))
    found = texts.select("doc_id", *carried, fixed_spans(text).alias("fixed"), further.alias("further"))
    apart = F.filter("further", lambda c: ~F.exists("fixed", lambda s: (s["start"] < c["start"] + F.char_length(c["value"]))
                                                    & (c["start"] < s["stop"])))
    found = saved(found.withColumn("further", apart), "spans")

    # At most 2 to the number of voters rows.
    patterns = found.select(F.explode("further.votes").alias("votes")).groupBy("votes").count().collect()
    accepted = F.array(*map(F.lit, accepted_votes(dict(patterns)))).cast("array<string>")
    added = F.transform(F.filter("further", lambda c: F.array_contains(accepted, c["votes"])),
                        lambda c: as_span(c, len(PATTERNS), "secret"))
    return found.select("doc_id", *carried, "fixed", F.array_sort(F.concat("fixed", added)).alias("spans"))


def accepted_votes(patterns: dict[str, int]) -> list[str]:
    """The vote patterns that the classifier accepts: it sees nothing else of a candidate.

    Candidates with three votes or none are taken as certain.
    """
    if not patterns:
        return []
    seen, counts = np.array([[*map(int, v)] for v in patterns], float), np.array([*patterns.values()], float)
    known = np.column_stack([counts * (seen.sum(axis=1) == 0), counts * (seen.sum(axis=1) >= 3)])
    weights = fit_linear(seen, posterior_labels(seen, counts, known, share=0.5), counts)
    odds = np.column_stack([seen, np.ones(len(seen))]) @ weights
    return sorted(v for v, o in zip(patterns, odds) if o > 0)


def listed(found: str) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: Column, found: str) -> Column:
    """The text with each span replaced by its kind in brackets, overlapping ones by the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(found, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["stop"]).alias("at"),
        F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
            done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with the number of each fixed kind."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed("fixed").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
