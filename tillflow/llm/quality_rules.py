"""Quality rules whose cut-offs hold a promised limit on rejected good documents.

Each rule measures one share of a text, such as the share of repeated words, and rejects
texts at or above a cut-off.  Labelled documents choose the cut-off, per stratum and rule:

* Cut-offs are tested from the highest down.  One passes if so few good documents lie at or
  above it that, were its true false-rejection rate over the limit, so few would be seen with
  at most the allowed chance (exact binomial tail).  Testing stops at the first that fails.
* The limit is split over the rules, and the allowed chance over all strata and rules
  (Bonferroni), so all promises hold together.
* Of the cut-offs that pass, the one that best tells poor from good documents is used.

A stratum with too few labelled documents to promise anything gets no cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import read

SPACES = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
MARKS = "!?|*#_=~^"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window that counts as repeated.
PHRASE = 5
#: Steps in which a share between 0 and 1 is measured.
STEPS = 100
RULES = ("symbols", "marks", "capitals", "repeated_lines", "repeated_words")


def _characters(text: Column, which: str) -> Column:
    return F.length(text) - F.length(F.translate(text, which, ""))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """``df`` with ``n_repeat_words``: how many of its ``words`` stand in five-word windows found twice or more.

    Equal windows are neighbours once their hashes are sorted.  Each step is a column of its own,
    so that it is computed once per text.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - PHRASE), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(PHRASE))))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    like = lambda x, i: F.coalesce(F.get("placed", i)["h"] == x["h"], F.lit(False))
    starts = F.transform(F.filter("placed", lambda x, i: like(x, i - 1) | like(x, i + 1)), lambda x: x["i"])
    covered = F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + PHRASE).alias("end"), (s["n"] + i + PHRASE - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"],
    )
    return (
        df.withColumn("windows", F.when(F.size("words") >= PHRASE, windows))
        .withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    )


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the counts that the rules use, from each whole ``text``.

    Words are runs of anything but ASCII white space.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    parts = docs.select(*keep, text.alias("text"), words.alias("words"), lines.alias("lines"))
    return _with_repeated_words(parts).select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _characters(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        _characters(F.col("text"), MARKS).cast("long").alias("n_marks"),
        _characters(F.col("text"), CAPITALS).cast("long").alias("n_capitals"),
    )


def base_failed() -> Column:
    """Texts of under ten words, or with over a fifth of their words in repeated phrases."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _levels() -> Column:
    """Each rule's share as a whole number of steps, as ``array<struct<rule,level>>``."""
    shares = [("n_symbols", "word_chars"), ("n_marks", "word_chars"), ("n_capitals", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words")]
    level = lambda part, whole: F.coalesce(F.floor(STEPS * F.try_divide(F.col(part), F.col(whole))), F.lit(0)).cast("int")
    return F.array(*(F.struct(F.lit(rule).alias("rule"), level(*share).alias("level")) for rule, share in zip(RULES, shares)))


def most_allowed(n: Column, rate: float, chance: float) -> Column:
    """The largest ``k`` for which at most ``k`` hits in ``n`` trials of probability ``rate`` have at most the ``chance``; -1 if none.

    That is the largest count whose exact upper (Clopper-Pearson) bound stays within ``rate``.
    """
    start = F.struct((n * math.log1p(-rate)).alias("term"), F.lit(-1e300).alias("sum"), F.lit(-1).alias("k"))

    def step(state: Column, j: Column) -> Column:
        high, low = F.greatest(state["sum"], state["term"]), F.least(state["sum"], state["term"])
        total = high + F.log1p(F.exp(low - high))
        following = state["term"] + F.log((n - j) / (j + 1.0)) + math.log(rate / (1 - rate))
        return F.struct(
            F.coalesce(following, F.lit(-1e300)).alias("term"),
            total.alias("sum"),
            F.when(total <= math.log(chance), j).otherwise(state["k"]).alias("k"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.floor(n * rate).cast("int")), start, step, lambda state: state["k"])


def fit_cutoffs(labelled: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)``: for each stratum a map from rule to the least rejected level.

    ``labelled`` holds ``stratum``, ``good`` (boolean) and ``levels``.  With confidence
    ``1 - error`` the rules together reject at most ``limit`` of each stratum's good documents.
    """
    rate = limit / len(RULES)
    counts = labelled.select("stratum", "good", F.inline("levels")).groupBy("stratum", "rule", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")
    ).checkpoint()
    # Levels are few, however many documents there are.
    down = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    whole = Window.partitionBy("stratum", "rule")
    tallied = counts.select(
        "stratum",
        "rule",
        "level",
        F.sum("good").over(down).alias("good_above"),
        F.sum("poor").over(down).alias("poor_above"),
        F.sum("good").over(whole).alias("all_good"),
        F.sum("poor").over(whole).alias("all_poor"),
    )
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    sizes = tallied.select("stratum", "rule", "all_good").distinct()
    allowed = sizes.select("stratum", "rule", most_allowed(F.col("all_good"), rate, error / tests).alias("allowed"))
    gain = F.col("poor_above") / F.col("all_poor") - F.col("good_above") / F.col("all_good")
    passed = tallied.join(allowed, ["stratum", "rule"]).where("good_above <= allowed and all_poor > 0").withColumn("gain", gain).where("gain > 0")
    best = passed.groupBy("stratum", "rule").agg(F.max_by("level", F.struct("gain", "level")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, counts, base_failed, kept)`` for every row of ``docs(doc_id, text, lang)``.

    The language is the stratum (null is one of its own).  ``labels(doc_id, quality)`` tells good
    (1) from poor (0) documents; documents that fail the base rules take no part in the choice.
    Without labels only the base rules reject.
    """
    strata = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    measured = text_measures(strata, ["doc_id", "stratum"]).checkpoint()
    judged = measured.withColumn("levels", _levels())
    known = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = fit_cutoffs(judged.where(~base_failed()).join(known, "doc_id").select("stratum", "good", "levels"))
    over = F.exists("levels", lambda x: x["level"] >= F.try_element_at("cutoffs", x["rule"]))
    return judged.join(cutoffs, "stratum", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & ~F.coalesce(over, F.lit(False))).alias("kept"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base verdict and final verdict of the quality rules for every document."""
    return apply_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
