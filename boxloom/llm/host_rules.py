"""Quality rules judged per host: a document goes if its host mostly fails a rule.

All of it is DataFrame functions.  Small hosts prove little by themselves, so
their failure rates are drawn towards the rate of all hosts by a beta prior that
is fitted to the spread between hosts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import SPACE, written

SYMBOLS = r"[#*$%&|<>]"

#: What a host is judged by: few words, repeated phrases, symbols, repeated lines.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(p: Column) -> Column:
            same = lambda x, j: (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"])
            return F.array_sort(F.transform(F.filter(p, lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        add = lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last"))
        total = F.aggregate(_let(placed, twice), start, add, lambda s: s["n"])
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total)

    windows = _let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return _let(windows, covered)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of words, their characters, symbols, lines with a word, repeated lines and repeated words."""
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "words": words,
        "lines": lines,
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    }


def measured(docs: DataFrame, keep: list[str], *, text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` with the counts of ``text_measures``; a null text has no words."""
    parts = docs.select(*keep, *[c.alias(f"_{n}") for n, c in text_measures(F.col(text)).items()])
    return parts.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_n_symbols").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measures: DataFrame, host: str, *, most: float = 0.5) -> DataFrame:
    """Per host: documents, the shrunk failure rate of each rule, and ``host_passes``.

    With hosts' rates of mean m and variance v, the prior is worth
    m (1 - m) / v - 1 documents, one at least.  A host passes unless some rule's
    shrunk rate exceeds ``most``.
    """
    failures = [F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in RULES.items()]
    hosts = measures.groupBy(host).agg(F.count("*").alias("documents"), *failures)
    spread = hosts.agg(*[f(n).alias(f"{n}_{k}") for n in RULES for k, f in (("mean", F.avg), ("var", F.var_pop))]).first().asDict()
    for name in RULES:
        mean, var = spread[f"{name}_mean"] or 0.0, spread[f"{name}_var"] or 0.0
        worth = max(1.0, mean * (1 - mean) / var - 1) if var else 1.0
        hosts = hosts.withColumn(name, (F.col(name) * F.col("documents") + mean * worth) / (F.col("documents") + worth))
    return hosts.withColumn("host_passes", F.greatest(*RULES, F.lit(0.0)) <= most)


def judge(docs: DataFrame, *, host: str, keep: list[str], text: str = "text", most: float = 0.5) -> DataFrame:
    """Columns ``keep`` of ``docs`` with their measures, ``base_failed`` and ``kept``.

    ``base_failed`` is a document's own failure (too short or repetitive);
    ``kept`` also asks that its host passes.  Rows without a host form one host;
    repeated rows count each time.  An empty table gives an empty result.
    """
    rows = written(measured(docs.withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit(""))), [*keep, "_host"], text=text), "host_rules")
    verdicts = written(host_verdicts(rows, "_host", most=most).select("_host", "host_passes"), "host_rules")
    failed = F.expr(f"({RULES['short']}) or ({RULES['repetitive']})")
    judged = rows.withColumn("base_failed", failed).join(verdicts, "_host")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_passes")).drop("_host", "host_passes")
