"""Finding personal data in whole texts, with DataFrame functions only.

Strict patterns with checks (address parts, checksums, digit counts) find
e-mail addresses, IP addresses, card numbers and phone numbers. These spans are
always redacted.

Wider patterns then propose anything that looks like an address or a long
number, and their spans may overlap. Boosted trees judge each by its format and
by what stands around it. They learn which proposals the strict patterns
confirm. A proposal that they don't confirm, or only in part, is redacted too if
its probability reaches a threshold calibrated on proposals kept out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.llm.trees import share, with_probability
from sluice.session import read_table

# Look-behinds and possessive quantifiers keep long runs of one kind of character linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![0-9])(?![ -][0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
PROPOSED_ADDRESS = r"(?<![^\s@])[^\s@]{1,64}+@[^\s@]{1,255}+"
PROPOSED_NUMBER = r"(?<![0-9])(?<![0-9][ ().-])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}(?![0-9])"
FEATURES = [
    "is_address", "characters", "digit_count", "digit_share", "separators", "dots", "plus", "letter_before", "symbol_before",
    "colon_before", "letter_after", "symbol_after", "distinct_digits",
]
PRECISION = 0.9


def located(text: Column, pattern: str, matches: Column, kind: str) -> Column:
    """All matches as spans: start and end in code points, value, and the characters around.

    The text between matches gives their places, as Spark has no function for these.
    """
    between = F.split(text, pattern, -1)
    after = F.slice(between, 2, F.greatest(F.size(matches), F.lit(1)))
    rows = F.zip_with(F.zip_with(between, matches, lambda b, m: F.struct(b.alias("b"), m.alias("m"))), after, lambda x, a: F.struct(x["b"].alias("b"), x["m"].alias("m"), a.alias("a")))
    span = "struct<start:bigint,end:bigint,kind:string,value:string,before:string,after:string>"

    def step(state, x):
        start = state["at"] + F.length(x["b"])
        end = start + F.length(x["m"])
        one = F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["m"].alias("value"),
            F.right(x["b"], F.lit(2)).alias("before"), F.left(x["a"], F.lit(1)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    found = F.aggregate(F.filter(rows, lambda x: x["m"].isNotNull()), first, step, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{span}>"))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit test of card numbers: every second digit from the right counts double."""
    each = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")

    def worth(c, i):
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.transform(each, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(digits_of(value))
    if kind == "ip":
        plain = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(plain(p)) <= 3) & (plain(p).substr(1, 3).cast("int") <= 255))
    if kind == "card":
        return (digits >= 14) & (digits <= 19) & passes_luhn(digits_of(value))
    if kind == "phone":
        return (digits >= 10) & (digits <= 15)
    return F.lit(True)


def _confirmed(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _ordered(spans: Column) -> Column:
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.when(place(s) > 0, place(s)).otherwise(len(KINDS) + 1).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
    ))
    return F.array_sort(keyed)


def spans_of(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``row``, ``doc_id``, the confirmed spans ``base`` and the proposed ones."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE))) | {"address": PROPOSED_ADDRESS, "number": PROPOSED_NUMBER}
    needs = {"email": "@", "phone": "+", "address": "@"}
    every = lambda kind, p: F.regexp_extract_all("text", F.lit(p), F.lit(0))
    none = F.array().cast("array<string>")
    matched = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text",
        *[(F.when(F.contains("text", F.lit(needs[k])), every(k, p)).otherwise(none) if k in needs else every(k, p)).alias(k) for k, p in patterns.items()],
    )
    found = {k: located(F.col("text"), p, F.col(k), k) for k, p in patterns.items()}
    base = F.concat(*[_confirmed(found[k], k) for k in KINDS])
    return matched.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _ordered(base).alias("base"),
        F.concat(found["address"], found["number"]).alias("proposed"),
    )


def _proposals(spans: DataFrame) -> DataFrame:
    """One row of features per proposed span, whether a confirmed span overlaps it,
    and whether it has letters or digits before or after all such spans."""
    one = spans.select("row", "base", F.explode("proposed").alias("s"))
    value, before, after = F.col("s.value"), F.col("s.before"), F.col("s.after")
    digits, n = digits_of(value), F.length("s.value")
    number = lambda c: c.cast("double")
    over = F.filter("base", lambda b: (b["start"] < F.col("s.end")) & (F.col("s.start") < b["end"]))
    low, high = F.array_min(F.transform(over, lambda b: b["start"])), F.array_max(F.transform(over, lambda b: b["end"]))
    outside = F.concat(value.substr(F.lit(1), (low - F.col("s.start")).cast("int")), value.substr((high - F.col("s.start") + 1).cast("int"), n))
    return one.select(
        "row", F.struct("s.start", "s.end", "s.kind").alias("span"), F.xxhash64("row", "s.start", "s.kind").alias("key"),
        (F.size(over) > 0).alias("label"), F.coalesce(outside.rlike(r"[\p{L}\p{N}]"), F.lit(True)).alias("further"),
        number(F.col("s.kind") == "address").alias("is_address"), number(n).alias("characters"), number(F.length(digits)).alias("digit_count"),
        share(F.length(digits), n).alias("digit_share"), number(F.length(F.regexp_replace(value, "[^ ()-]", ""))).alias("separators"),
        number(F.length(F.regexp_replace(value, "[^.]", ""))).alias("dots"), number(value.startswith("+")).alias("plus"),
        number(before.rlike(r"\p{L}$")).alias("letter_before"), number(before.rlike(r"[^\p{L}\s]$")).alias("symbol_before"),
        number(before.rlike(r"[:=]\s?$")).alias("colon_before"), number(after.rlike(r"^\p{L}")).alias("letter_after"),
        number(after.rlike(r"^[^\p{L}\s]")).alias("symbol_after"), number(F.size(F.array_distinct(F.split(digits, "")))).alias("distinct_digits"),
    )


def _threshold(scored: DataFrame, precision: float) -> float:
    """The lowest probability from which on ``precision`` of the proposals kept out of training are confirmed."""
    steps = (
        scored.where("held_out").groupBy(F.floor(F.col("probability") * 100).alias("step"))
        .agg(F.sum(F.col("label").cast("int")).alias("right"), F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    )
    best, right, n = 1.01, 0, 0
    for r in steps:
        right, n = right + r["right"], n + r["n"]
        if right >= precision * n:
            best = r["step"] / 100
    return best


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Find personal data in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, the array ``base`` of confirmed spans, and the array
    ``spans`` of all spans to redact; a span has ``start``, ``end`` (exclusive,
    in code points) and ``kind``. A null text counts as empty and has no spans.
    Repeated rows are searched each; an empty table gives an empty result.
    """
    spans = stored(spans_of(docs), "spans")
    proposals = stored(_proposals(spans).withColumn("held_out", F.pmod("key", F.lit(5)) == 0), "proposals")
    scored = with_probability(proposals, proposals.where("not held_out"), FEATURES)
    scored = stored(scored.select("row", "span", "label", "further", "held_out", "probability"), "scored")
    least = _threshold(scored, precision)
    added = scored.where(F.col("further") & (F.col("probability") >= least)).groupBy("row").agg(F.collect_list("span").alias("added"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    slim = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return spans.join(added, "row", "left").select(
        "doc_id", slim.alias("base"), _ordered(F.concat(slim, F.coalesce("added", none))).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans merge into the first."""
    def step(state, s):
        cut = F.greatest(s["end"], state["at"])
        new = s["start"] >= state["at"]
        piece = F.when(new, F.concat(text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(cut.alias("at"), F.concat(state["out"], piece).alias("out"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, first, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text).cast("bigint"))))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and digests of the personal data in the whole ``documents`` table."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
