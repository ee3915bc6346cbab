"""Quality rules: a table of thresholds compiled into one projection over the text."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.words import bind, ratio, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for on with as by it this an are was be at from or not he she they we you "
    "le les des est et une du dans pour qui sur pas au il elle ne un en "
    "der die das und ist nicht ein eine zu den von mit auf für im dem sich "
    "el y los las una por con para del se su al es lo de la que"
).split()

WINDOW = 8


class Rule(NamedTuple):
    """A text passes when ``low <= metric <= high``; a missing bound does not limit."""

    metric: str
    low: float | None
    high: float | None


# Metrics are defined in ``ratios``.
RULES = [
    Rule("mean_word_length", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("shouts_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.03, None),
    Rule("repeated_neighbour_ratio", None, 0.3),
    Rule("duplicate_line_ratio", None, 0.5),
]


def _joined_with(step: int):
    """Fingerprints of twice as many words: each one combined with the one ``step`` places on."""
    return lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h), F.lit(1))),
                                lambda a, b: F.xxhash64(a, b))


def repeated_window_words(w: Column, n: int = WINDOW) -> Column:
    """How many words lie in an ``n``-word window whose words also form another window of the array.

    Windows are compared by 64-bit fingerprints, built by doubling: of one
    word, then of two, four and eight. Only texts with an equal pair sort their
    windows, so the cost stays near the length of the text.
    """
    if n & (n - 1):
        raise ValueError("the window must be a power of two")
    prints = F.transform(w, lambda x: F.xxhash64(x))
    step = 1
    while step < n:
        prints = bind(prints, _joined_with(step))
        step *= 2

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = bind(pairs, lambda s: F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda x: x["i"])),
            F.struct(F.lit(-n).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(n), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    whole = bind(prints, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (n - 1), F.lit(0))))
    return bind(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' other columns replaced by counts over the whole text, under ``_q``.

    Everything is computed per row by built-in expressions: no shuffle.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda x: x.rlike("[^ \t-\r]"))
    split = docs.withColumn("_w", words(F.col(text))).withColumn("_l", lines)
    w = F.col("_w")
    return split.withColumn("_q", F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(raw, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
        F.size("_l").cast("bigint").alias("n_lines"),
        F.regexp_count(raw, F.lit("!")).cast("bigint").alias("n_shouts"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))).cast("bigint")
        .alias("n_repeated_neighbours"),
    )).drop("_w", "_l")


def ratios(q: Column) -> dict[str, Column]:
    """The metrics that rules may bound."""
    n = q["n_words"]
    return {
        "mean_word_length": ratio(q["word_chars"], n),
        "symbols_per_word": ratio(q["n_symbols"], n),
        "shouts_per_word": ratio(q["n_shouts"], n),
        "stop_word_ratio": ratio(q["n_stop_words"], n),
        "repeated_neighbour_ratio": ratio(q["n_repeated_neighbours"], n),
        "duplicate_line_ratio": ratio(q["n_dup_lines"], q["n_lines"]),
    }


def compile_rules(rules: list[Rule], metrics: dict[str, Column]) -> Column:
    """One boolean expression that holds when every rule does."""
    tests = [F.lit(True)]
    for r in rules:
        if r.low is not None:
            tests.append(metrics[r.metric] >= r.low)
        if r.high is not None:
            tests.append(metrics[r.metric] <= r.high)
    return reduce(lambda a, b: a & b, tests)


def judge(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """Documents with ``_q`` (counts, see ``measures``), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words lie in
    repeated 8-word windows. ``kept``: not failed, and within every rule. A null
    or blank text has no words and fails. Repeated rows are judged alike.
    """
    q = F.col("_q")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    # Dropping clashing columns first lets the verdict of this run stand.
    return (measures(docs.drop("_w", "_l", "_q", "base_failed", "kept"), text)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules, ratios(q))))


def keep_good(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    own = docs.select(*(F.col(f"`{c}`").alias(a) for c, a in names.items()))
    # The row number keeps the optimizer from copying the whole projection into the filter, once for each use of a count.
    judged = judge(own, rules, names[text]).withColumn("_row", F.monotonically_increasing_id())
    return judged.filter(F.col("kept") & (F.col("_row") >= 0)).select(*(F.col(a).alias(c) for c, a in names.items()))
