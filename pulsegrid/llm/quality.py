"""Rules for text quality, run as a cascade that stops at the first failure.

Every rule is a column expression.  On a sample, each rule's cost (time to
evaluate it) and selectivity (share of documents it rejects) are estimated; the
rules then run in the order of rejections per cost, and a document that fails
one is not tested by the later ones.  The order changes the time, never the
verdict: a document is kept if it passes all rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.stages import read_corpus, unused_name, written

#: Documents of the sample on which costs and selectivities are estimated.
SAMPLE_ROWS = 2000
#: Words in a window that must not return in a text.
WINDOW_WORDS = 8
WHITE_SPACE = r"[ \t-\r]"

Measure = Callable[[str], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    size = F.size(words)

    def doubled(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    one = F.transform(words, lambda word: F.xxhash64(word))
    windows = let(let(let(one, lambda h: doubled(h, 1)), lambda h: doubled(h, 2)),
                  lambda h: F.slice(doubled(h, 4), F.lit(1), F.size(h) - (WINDOW_WORDS - 1)))

    def covered(sorted_windows: Column) -> Column:
        starts = F.filter(sorted_windows, lambda w, i: (
            F.get(sorted_windows, i - 1)["hash"].eqNullSafe(w["hash"])
            | F.get(sorted_windows, i + 1)["hash"].eqNullSafe(w["hash"])))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda w: w["at"])),
            F.struct(F.lit(-WINDOW_WORDS).alias("at"), F.lit(0).alias("words")),
            lambda done, at: F.struct(at.alias("at"), (done["words"] + F.least(
                F.lit(WINDOW_WORDS), at - done["at"])).alias("words")),
            lambda done: done["words"])

    return F.when(size > WINDOW_WORDS, let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), covered),
    ).otherwise(0))).otherwise(0).cast("long")


def _without(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, by name; ``words`` are the text's words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _without(text, "[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(lines).cast("long"),
        "n_capitals": _without(text, r"\p{Lu}"),
        "n_letters": _without(text, r"\p{L}"),
        "n_distinct": F.size(F.array_distinct(words)).cast("long"),
    }


#: Measures that every document's report carries.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule is true for a document to reject.
BASE_RULES: dict[str, Callable[[Measure], Column]] = {
    "too_short": lambda m: m("n_words") < 20,
    "repeats_itself": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
}
RULES: dict[str, Callable[[Measure], Column]] = {
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "repeated_lines": lambda m: (m("n_dup_lines") > 2) & (10 * m("n_dup_lines") > 3 * m("n_lines")),
    "few_distinct_words": lambda m: m("n_distinct") * m("n_distinct") < 8 * m("n_words"),
    "shouting": lambda m: 10 * m("n_capitals") > 3 * m("word_chars"),
    "not_letters": lambda m: 10 * m("n_letters") < 6 * m("word_chars"),
    "word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words")),
}


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second, estimated on ``sample``."""
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.avg(rejects.cast("double"))).first()[0] or 0.0
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(worth, key=worth.get, reverse=True)


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True if no rule rejects; later rules are not evaluated after a rejection."""
    verdict = F.when(F.coalesce(rules[order[0]], F.lit(False)), False)
    for name in order[1:]:
        verdict = verdict.when(F.coalesce(rules[name], F.lit(False)), False)
    return verdict.otherwise(True)


def sample_rows(docs: DataFrame, text: str) -> DataFrame:
    """A bounded sample of documents with their words, written once."""
    return written(docs.select(F.col(text).alias("_text")).limit(SAMPLE_ROWS)
                   .withColumn("_words", text_words(F.col("_text"))), "quality-sample")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, columns unchanged.

    A null or empty text is too short and goes.  Repeated rows share their fate.
    """
    rules_for = lambda text, words: {
        name: rule(measures(F.col(text), F.col(words)).__getitem__) for name, rule in (BASE_RULES | RULES).items()}
    order = order_rules(sample_rows(docs, text), rules_for("_text", "_words"))
    words = unused_name(docs, "words")
    return docs.withColumn(words, text_words(F.col(text))).filter(passes(rules_for(text, words), order)).select(*docs.columns)


def judge(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The reported measures of every document and whether it is kept.

    ``base_failed`` marks texts that are too short or repeat themselves; the
    other rules decide on the rest as a cascade.
    """
    found = measures(F.col("_text"), F.col("_words"))
    known = lambda name: F.col(name) if name in REPORTED else found[name]
    rules = {name: rule(found.__getitem__) for name, rule in RULES.items()}
    order = order_rules(sample_rows(docs, text), rules)
    base = docs.select(key, F.col(text).alias("_text"), text_words(F.col(text)).alias("_words"))
    base = base.withColumns({name: found[name] for name in REPORTED})
    failed = base.withColumn("base_failed", BASE_RULES["too_short"](known) | BASE_RULES["repeats_itself"](known))
    cascade = {"base": F.col("base_failed")} | {name: rule(known) for name, rule in RULES.items()}
    return failed.select(key, *REPORTED, "base_failed", passes(cascade, ["base", *order]).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return judge(read_corpus(spark, sf_dir, "documents"))
