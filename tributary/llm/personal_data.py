"""Personal data in texts: known formats, and unseen identifiers found by their contexts.

E-mail and IP addresses, card and phone numbers have formats of their own.
These, with key-like strings, are the seeds of a bootstrap: the words before
them are patterns, and a pattern that mostly precedes sure identifiers makes
other identifier-like strings after it surer, which in turn strengthens their
other patterns. After a few rounds, strings of high confidence are reported as
kind ``id``.

Everything runs as DataFrame expressions. The patterns never backtrack over
long runs, places are running sums over a text's matches, and overlaps are found
in one ordered pass, so that texts of any length and with any number of matches
take time in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import materialise

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = "A-Za-z0-9._%+-"
#: A match starts where a run of its characters starts, or right after the match before.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Whole runs of 14 to 19 digits with at most one blank or hyphen between two.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Strings that could be identifiers: six characters or more, with a digit.
TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{6,}+"
#: Keys that are sure by their form: long mixed hexadecimal strings and access key names.
KEY = r"^(?:(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}|AKIA[0-9A-Z]{16})$"
#: The word before a string, with what stands between them; tried only where a word begins.
BEFORE = r"(?<!\p{L})(\p{L}++)[^\p{L}0-9]{1,4}$"
ROUNDS = 3
#: Different values a pattern must precede, and the confidence at which a string is reported.
SUPPORT = 3
SURE = 0.6


PIECES = "array<struct<kind:int,nth:int,gap:int,size:int,word:string,value:string>>"


def pieces(text: Column, kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` in their order: code points between a match and the one before, its size, value, and the word before it."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    made = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value")), lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(m["gap"]).alias("gap"), F.length(m["value"]).alias("size"),
        F.lower(F.regexp_extract(m["gap"], BEFORE, 1)).alias("word"), m["value"].alias("value")))
    return F.when(F.size(values) > 0, made).otherwise(F.expr(f"cast(array() as {PIECES})"))


def digits(value: Column) -> Column:
    """The digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of up to 19 digits has a valid Luhn check digit."""
    from_right = F.reverse(number)
    total = F.lit(0)
    for i in range(19):
        digit = F.coalesce(F.substring(from_right, i + 1, 1).try_cast("int"), F.lit(0))
        total = total + (digit if i % 2 == 0 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def all_pieces(text: Column) -> Column:
    """Matches of every known format, and strings that could be identifiers, in one array."""
    none = F.expr(f"cast(array() as {PIECES})")
    has_digit = text.rlike("[0-9]")
    return F.concat(
        F.when(text.contains("@"), pieces(text, "email", EMAIL)).otherwise(none),
        F.when(has_digit, F.concat(pieces(text, "ip", IP), pieces(text, "card", CARD), pieces(text, "id", TOKEN))).otherwise(none),
        F.when(text.contains("+") & has_digit, pieces(text, "phone", PHONE)).otherwise(none))


def well_formed(kind: Column, value: Column) -> Column:
    """Whether a match passes the check of its format: octets up to 255, a card's check digit, a phone's 10 to 15 digits."""
    parts = F.split(value, r"\.")
    octets = F.forall(parts, lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    return (F.when(kind == KINDS.index("ip"), octets).when(kind == KINDS.index("card"), passes_luhn(digits(value)))
            .when(kind == KINDS.index("phone"), F.length(digits(value)).between(10, 15)).otherwise(True))


def placed_spans(marked: DataFrame) -> DataFrame:
    """Start and end of every valid match: ``at, start, end, kind, word, value``.

    ``marked`` holds the ``pieces`` of each text ``at``. Strings that overlap a
    known format are part of it, and left out.
    """
    identifier = F.col("kind") == KINDS.index("id")
    before = Window.partitionBy("at", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marked.select("at", F.inline("pieces")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before).cast("int"))
    found = found.withColumn("start", F.col("end") - F.col("size")).where(well_formed(F.col("kind"), F.col("value")))
    # Of the known formats that start up to here, how far the furthest goes; of those that start later, where the next does.
    upward = Window.partitionBy("at").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.partitionBy("at").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1)
    covered = (F.coalesce(F.max(F.when(~identifier, F.col("end"))).over(upward), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(F.when(~identifier, F.col("start"))).over(downward), F.col("end")) < F.col("end"))
    return found.withColumn("covered", identifier & covered).where(~F.col("covered")).select(
        "at", "start", "end", "kind", "word", "value")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def confident_values(strings: DataFrame, words: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Confidence of each (``word``, ``value``) pair, from a graph of patterns and the strings that follow them.

    ``strings`` has a row per occurrence: the pattern's ``word``, the
    ``value`` and whether it is a ``seed``. ``words`` counts how often each
    word occurs at all (``n``), so that words used everywhere prove nothing.
    A pattern's confidence is its strings' mean confidence over all uses of
    the word; a string is as sure as its patterns together make it.
    """
    edges = materialise(
        strings.groupBy("word", "value").agg(F.count(F.lit(1)).alias("times"), F.max("seed").alias("seed")).join(
            words, "word"), "identifier-edges")
    scored = edges.withColumn("sure", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("word").agg(
            (F.sum(F.col("times") * F.col("sure")) / (F.first("n") + 1)).alias("trust"),
            F.sum(F.when(F.col("sure") >= SURE, 1).otherwise(0)).alias("support")).where(F.col("support") >= SUPPORT)
        trusted = edges.join(patterns, "word", "left").withColumn("trust", F.least(F.coalesce("trust", F.lit(0.0)), F.lit(0.999)))
        values = trusted.groupBy("value").agg(
            F.max("seed").alias("known"), (1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("guess"))
        scored = edges.join(values, "value").withColumn(
            "sure", F.when(F.col("known"), 1.0).otherwise(F.col("guess"))).drop("known", "guess")
        scored = materialise(scored, "identifier-round")
    return scored.select("word", "value", "sure")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data per document.

    Returns ``doc_id``, counts ``n_email, n_ip, n_card, n_phone, n_id``,
    ``base_sha256`` (digest of the spans of known formats) and ``spans`` (all
    of them, as ``kind:start:end`` in code points, end exclusive). Null texts
    are empty and hold nothing; repeated rows are returned each.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    read = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), body.alias("body"))
    marked = materialise(read.select(
        "doc_id", all_pieces(F.col("body")).alias("pieces"), F.monotonically_increasing_id().alias("at")), "personal-data")
    identifier = F.col("kind") == KINDS.index("id")
    spans = materialise(placed_spans(marked.where(F.size("pieces") > 0)).withColumn(
        "seed", ~identifier | F.col("value").rlike(KEY)).withColumn("value", F.lower("value")), "personal-data-spans")

    # How often a word is used at all, over all documents; tasks add up their own words before they meet.
    words = read.select(
        F.explode(F.split(F.lower("body"), r"[^\p{L}]+")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sure = confident_values(spans.where("word <> ''").select("word", "value", "seed"), words)
    kept = spans.join(sure, ["word", "value"], "left").where(F.col("seed") | (F.col("sure") >= SURE))
    listed = kept.groupBy("at").agg(F.collect_list(F.struct("start", "kind", "end")).alias("all"))

    every = F.coalesce("all", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))
    of_kind = lambda k: F.size(F.filter("every", lambda s: s["kind"] == KINDS.index(k))).cast("bigint").alias(f"n_{k}")
    return marked.select("doc_id", "at").join(listed, "at", "left").select("doc_id", every.alias("every")).select(
        "doc_id", *[of_kind(k) for k in KINDS],
        F.sha2(written(F.filter("every", lambda s: s["kind"] != KINDS.index("id"))), 256).alias("base_sha256"),
        written(F.col("every")).alias("spans"))
