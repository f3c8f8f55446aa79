"""Quality rules whose thresholds keep the share of good documents they reject under control.

Fixed rules reject very short and very repetitive texts. Further rules compare a
measure of the text with a cutoff, and the cutoffs come from labelled documents:
for each stratum (language) and rule, cutoffs are tried from the most lenient to
the strictest. A cutoff is certified if so few good documents lie beyond it that,
were the true share of them above `RISK`, a count as low would have a probability
of `ERROR` at most (the exact binomial tail). Trying stops at the first cutoff
that fails, so the order costs no correction; the strata and rules share `ERROR`
and `RISK` evenly, so all limits hold together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryspell.plans.context import keep

RISK = 0.04
"""Largest share of a stratum's good documents that its rules together may reject."""

ERROR = 0.05
"""Probability that any limit is broken, over all strata and rules."""

SPACE = " \t\n\x0b\x0c\r"
CUTOFFS = [round(1 - 0.02 * i, 2) for i in range(1, 50)]
"""Shares of a text beyond which a rule may reject it, from the most lenient to the strictest."""

RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "shouts": "n_shouts / n_words",
}
"""The measures with learned cutoffs."""


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once for an expression that refers to it many times."""
    return F.transform(F.array(value), use)[0]


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three which occurs twice or more."""

    def covered(places: Column) -> Column:
        after = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(after, F.lit(0), lambda total, n: total + n)

    def repeated(runs: Column) -> Column:
        same = F.filter(runs, lambda r, i: (F.get(runs, i - 1)["run"] == r["run"]) | (F.get(runs, i + 1)["run"] == r["run"]))
        return F.array_sort(F.transform(same, lambda r: r["place"]))

    def run(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("place"))

    runs = F.array_sort(F.transform(F.sequence(F.lit(0), F.size(words) - 3), run))
    return F.when(F.size(words) < 4, 0).otherwise(_with(_with(runs, repeated), covered))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and the counts that the rules use, for every whole text (null: no words)."""
    text = F.coalesce("text", F.lit(""))

    def words(t: Column) -> Column:
        return F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.endswith("!"))).alias("n_shouts"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("lang", F.lit("")).alias("stratum"),
        _with(words(text), of_words).alias("w"),
        _with(lines, of_lines).alias("l"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        _count_chars(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        _count_chars(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    )
    return rows.select("doc_id", "stratum", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals")


def _tail(found: Column, of: Column, share: float) -> Column:
    """Probability of `found` or fewer among `of` if each counts with probability `share`."""
    odds = share / (1 - share)
    start = of * F.log1p(F.lit(-share))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((of - i + 1) / i * odds)
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(found > 0, F.sequence(F.lit(1), found)).otherwise(F.array().cast("array<int>"))
    # Beyond the mean the tail is over a half, far from any certificate: no need to add it up.
    total = F.aggregate(terms, F.struct(start.alias("term"), F.exp(start).alias("sum")), add, lambda s: s["sum"])
    return F.when(found > of * share, 1.0).otherwise(total)


def _beyond() -> Column:
    rules = [F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(f"try_divide({x.replace(' / ', ', ')})"), F.lit(0.0)).alias("value")) for name, x in RULES.items()]
    return F.array(*rules)


def thresholds(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum, rule, cutoff`` of every rule with a certified cutoff.

    `labels` has ``doc_id`` and ``quality`` (1: good). Documents that the fixed
    rules reject and those without a label don't count.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    held = measured.where(~base_failed()).join(good, "doc_id").select("stratum", F.explode(_beyond()).alias("r")).select("stratum", "r.*")
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    beyond = F.size(F.filter(cutoffs, lambda c: F.col("value") <= c))
    counts = held.groupBy("stratum", "rule", beyond.alias("passes")).agg(F.count("*").alias("docs"))
    # One row per stratum, rule and cutoff from here on. A document that passes k cutoffs lies beyond the later ones.
    per = counts.groupBy("stratum", "rule").agg(F.sum("docs").cast("int").alias("of"), F.collect_list(F.struct("passes", "docs")).alias("counts"))
    strata = per.select(F.count_distinct("stratum").alias("strata"))
    tried = per.select("stratum", "rule", "of", "counts", F.posexplode(cutoffs).alias("step", "cutoff"))
    found = F.aggregate("counts", F.lit(0), lambda n, c: n + F.when(c["passes"] <= F.col("step"), c["docs"]).otherwise(0).cast("int"))
    tried = tried.withColumn("found", found)
    each = strata.first()[0] * len(RULES)
    tried = tried.withColumn("fails", (_tail(F.col("found"), F.col("of"), risk / len(RULES)) > error / max(each, 1)).cast("int"))
    order = Window.partitionBy("stratum", "rule").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return tried.withColumn("failed", F.max("fails").over(order)).where("failed = 0").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Reads ``doc_id``, ``text`` and ``lang`` of `docs`; other columns are ignored.
    Returns a row per input row: the counts, ``base_failed`` for the fixed rules
    and ``kept``. A null text has no words and fails. A stratum without enough
    labels has no certified cutoff, so only the fixed rules reject there.
    """
    measured = keep(measures(docs))
    limits = thresholds(measured, labels).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = measured.join(limits, "stratum", "left")
    rejects = F.exists(_beyond(), lambda r: F.coalesce(r["value"] > F.try_element_at("cutoffs", r["rule"]), F.lit(False)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~rejects).alias("kept"), "stratum",
    )
