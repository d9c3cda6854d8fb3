"""Secrets in texts: fixed patterns, and character models that tell random strings from ordinary identifiers.

Patterns catch assignments to telling names, access keys and long hexadecimal strings. Other long tokens are judged by
two first-order Markov models over characters, one of random strings and one of ordinary identifiers: a token whose
log-likelihood ratio is high enough is reported as random. Both models are trained on samples labelled by the patterns:
what they catch is random, the words of texts in which they catch nothing are ordinary. Everything here is DataFrame
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

# Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
# Patterns of the fixed kinds; the value of an assignment is its second group and has 8 or more characters.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}+"
MIN_VALUE = 8

# Tokens judged by the models, and words that identifiers are learned from.
RANDOM_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
IDENTIFIER = r"[A-Za-z0-9_-]{6,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
# Texts whose tokens train the models, at most about so many of each label.
TRAINING_TEXTS = 1000
# A random string is taken to be this much rarer than an ordinary token; the ratio has to outweigh it.
PRIOR_ODDS = 1e-6
# Items of an array that are worked on together.
_RUN = 64
# Counts that every step starts from: any step is to be expected in random strings, also those the samples lack.
_START = {"random": 5.0, "ordinary": 0.5}


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once; inside a lambda, an expression would be computed again for every item."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(items: Column) -> Column:
    """An array cut into runs of ``_RUN`` items, so that work on each run costs the same however long the array is."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(_RUN))).otherwise(F.expr("cast(array() as array<int>)"))
    return F.transform(starts, lambda at: F.slice(items, at, _RUN))


def _ends(lengths: Column) -> Column:
    """Running totals of an array."""
    none = F.expr("cast(array() as array<int>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("ends"))

    def step(state: Column, n: Column) -> Column:
        end = state["at"] + n
        return F.struct(end.alias("at"), F.concat(state["ends"], F.array(end)).alias("ends"))

    return F.aggregate(lengths, start, step, lambda s: s["ends"])


def _spans(text: Column, pattern: str, found: Column, kept: Column) -> Column:
    """Start and end of each match in code points. ``found`` holds all matches, ``kept`` says which ones count.

    A match ends where the lengths of all matches and of the text between them add up to. They are added up run by run,
    as an array that grows by one item at a time is copied each time.
    """
    between = F.split(text, pattern, -1)
    matches = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: F.struct((F.length(b) + F.length(m)).alias("step"), F.length(m).alias("length")))

    def placed(run: Column, at: Column) -> Column:
        return F.zip_with(run["ends"], run["lengths"], lambda end, n: F.struct((at + end - n).alias("start"), (at + end).alias("end")))

    def joined(runs: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), _ends(F.transform(runs, lambda run: F.element_at(run["ends"], -1))))
        return F.flatten(F.zip_with(runs, F.slice(before, 1, F.size(runs)), placed))

    added = _once(matches, lambda m: F.transform(_runs(m), lambda run: F.struct(_ends(run["step"]).alias("ends"), run["length"].alias("lengths"))))
    marked = F.filter(F.zip_with(_once(added, joined), kept, lambda s, k: F.struct(s.alias("span"), k.alias("kept"))), lambda m: m["kept"])
    return F.when(F.size(found) > 0, F.transform(marked, lambda m: m["span"])).otherwise(F.expr("cast(array() as array<struct<start:int,end:int>>)"))


def _free(spans: Column, fixed: Column) -> Column:
    """The spans that overlap none of the fixed ones. Spans come by start; runs of both are compared before their items."""

    def bounded(spans: Column) -> Column:
        return F.transform(_runs(spans), lambda r: F.struct(F.array_min(r["start"]).alias("start"), F.array_max(r["end"]).alias("end"), r.alias("run")))

    def meets(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def apart(run: Column, runs: Column) -> Column:
        near = F.flatten(F.transform(F.filter(runs, lambda b: meets(run, b)), lambda b: b["run"]))
        return _once(near, lambda near: F.filter(run["run"], lambda s: ~F.exists(near, lambda f: meets(s, f))))

    held = _once(_once(F.sort_array(fixed), bounded), lambda runs: F.flatten(F.transform(bounded(spans), lambda run: apart(run, runs))))
    return F.when((F.size(spans) > 0) & (F.size(fixed) > 0), held).otherwise(spans)


def _all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _true(found: Column) -> Column:
    return F.transform(found, lambda m: F.lit(True))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """Add the spans of the fixed patterns in ``text`` as columns assign, access and hex."""
    text, none = F.col("text"), F.expr("cast(array() as array<string>)")
    # Plain substring searches spare most texts the slower patterns.
    assigns, keys = text.contains("=") | text.contains(":"), text.contains("AKIA")
    found = docs.select("*", F.when(assigns, _all(text, ASSIGNMENT)).otherwise(none).alias("_a"), F.when(keys, _all(text, ACCESS_KEY)).otherwise(none).alias("_k"), _all(text, HEXADECIMAL).alias("_h"))
    values = F.transform(_all(F.col("text"), ASSIGNMENT, 2), lambda v: F.length(v) >= MIN_VALUE)
    return found.select(
        *docs.columns,
        F.when(F.size("_a") > 0, _spans(F.col("text"), ASSIGNMENT, F.col("_a"), values)).otherwise(_spans(F.lit(""), "-", F.col("_a"), _true(F.col("_a")))).alias("assign"),
        _spans(F.col("text"), ACCESS_KEY, F.col("_k"), _true(F.col("_k"))).alias("access"),
        _spans(F.col("text"), HEXADECIMAL, F.col("_h"), _true(F.col("_h"))).alias("hex"),
    )


def _steps(token: Column) -> Column:
    """The steps of a token from character to character, as numbers; characters outside the alphabet share one place."""
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    size = len(ALPHABET) + 1
    return F.zip_with(F.slice(places, 1, F.greatest(F.size(places) - 1, F.lit(0))), F.slice(places, 2, F.size(places)), lambda a, b: a * size + b)


def log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every step between characters.

    ``samples`` holds labelled tokens (token, random). Counts are summed by Spark; what comes back has an entry for each
    pair of characters at most.
    """
    size = len(ALPHABET) + 1
    steps = samples.select("random", F.explode(_steps(F.col("token"))).alias("step")).groupBy("step")
    counts = steps.agg(F.sum(F.col("random").cast("long")).alias("random"), F.sum((~F.col("random")).cast("long")).alias("ordinary")).collect()
    ratios = [0.0] * (size * size)
    for sign, label in ((1, "random"), (-1, "ordinary")):
        table = [_START[label]] * (size * size)
        for row in counts:
            table[row["step"]] += row[label]
        for first in range(size):
            total = sum(table[first * size : (first + 1) * size])
            for step in range(first * size, (first + 1) * size):
                ratios[step] += sign * math.log(table[step] / total)
    return ratios


def training_tokens(marked: DataFrame) -> DataFrame:
    """Labelled tokens (token, random) from about ``TRAINING_TEXTS`` texts of each label, chosen by a hash of their ids."""
    held = F.size("assign") + F.size("access") + F.size("hex") > 0
    sizes = {r["held"]: r["n"] for r in marked.groupBy(held.alias("held")).agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("training"), "doc_id"), 11) * F.lit(2.0**-53)
    text = F.col("text")
    value = F.concat(F.filter(_all(text, ASSIGNMENT, 2), lambda v: F.length(v) >= MIN_VALUE), _all(text, ACCESS_KEY), _all(text, HEXADECIMAL))
    random = marked.where(held & (draw < TRAINING_TEXTS / max(sizes.get(True, 0), 1))).select(F.explode(value).alias("token"), F.lit(True).alias("random"))
    ordinary = marked.where(~held & (draw < TRAINING_TEXTS / max(sizes.get(False, 0), 1))).select(F.explode(_all(F.col("text"), IDENTIFIER)).alias("token"), F.lit(False).alias("random"))
    return random.unionByName(ordinary)


def secrets(docs: DataFrame) -> DataFrame:
    """Spans of every kind for each document: doc_id and assign, access, hex, random (arrays of start and end).

    Spans count code points, end exclusive. A NULL text is empty and has none. Random tokens that overlap a fixed
    pattern's span are not reported twice.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = pattern_spans(texts)
    ratios = log_ratios(training_tokens(marked))
    table = F.array(*[F.lit(round(r, 6)) for r in ratios])
    likely = -math.log(PRIOR_ODDS)

    def random(token: Column) -> Column:
        return F.aggregate(_steps(token), F.lit(0.0), lambda total, step: total + F.get(F.col("ratios"), step)) > likely

    tokens = marked.withColumn("tokens", _all(F.col("text"), RANDOM_TOKEN)).withColumn("ratios", F.when(F.size("tokens") > 0, table))
    judged = tokens.withColumn("judged", F.transform("tokens", random))
    spans = judged.withColumn("random", _spans(F.col("text"), RANDOM_TOKEN, F.col("tokens"), F.col("judged")))
    return spans.select("doc_id", "assign", "access", "hex", _free(F.col("random"), F.concat("assign", "access", "hex")).alias("random"))


def listed(*kinds: str) -> Column:
    """Spans of the given kinds as ``kind:start:end``, by start and then kind in the order given, joined by commas."""

    def ranked(kind: str) -> Column:
        place = F.lit(kinds.index(kind))
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), place.alias("kind"), s["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    text = F.transform(F.sort_array(F.concat(*map(ranked, kinds))), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(text, ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(*KINDS[:3]), 256).alias("base_sha256"),
        listed(*KINDS).alias("spans"),
    )
