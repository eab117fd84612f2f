"""Rule-based quality filter whose thresholds follow each language and source.

Every document is measured once. Documents that pass two fixed base rules feed
quantile sketches, one per language, source and measure. The sketches merge:
those of a language's sources give the thresholds of sources with too few
documents, and all together those of rare languages. A document is kept when
none of its measures lies far outside the middle half of its own group.

Defined results for odd input: a null or blank text has no words and fails the
base rules; null languages and sources form groups of their own; repeated rows
are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import bound, read_table, words_of
from ledgerline.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# Measure and the smallest spread its middle half is taken to have, so that a
# group of nearly equal documents does not reject ordinary variation.
MEASURES = {
    "symbol_share": 0.01,
    "loud_share": 0.04,
    "repeat_share": 0.06,
    "duplicate_line_share": 0.15,
    "word_length": 0.75,
}
FENCE = 3.0
MIN_GROUP = 200
SKETCH_K = 200


def _covered_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once; windows are digests by position."""
    def repeated(keyed: Column) -> Column:
        same = lambda s, i: s["h"].eqNullSafe(F.get(keyed, i - 1)["h"]) | s["h"].eqNullSafe(F.get(keyed, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(keyed, same), lambda s: s["i"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.get(places, i + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bound(bound(keyed, repeated), covered)


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that the text holds twice or more."""
    def windows(h: Column) -> Column:
        first = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered_words(w))

    return bound(bound(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and the shares that the thresholds judge."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", "lang", "source",
        bound(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[\p{Lu}!]")).alias("loud"),
        bound(lines, lambda l: F.struct(
            F.size(l).alias("n"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("again"))).alias("l"))
    n, chars = F.greatest(F.col("w.n_words"), F.lit(1)), F.greatest(F.col("w.word_chars"), F.lit(1))
    return counted.select(
        "doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols",
        F.col("l.again").alias("n_dup_lines"), "w.n_repeat_words",
        ((F.col("w.n_words") < MIN_WORDS)
         | (100 * F.col("w.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("w.n_words"))).alias("base_failed"),
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("loud") / chars).alias("loud_share"),
        (F.col("w.n_repeat_words") / n).alias("repeat_share"),
        (F.col("l.again") / F.greatest(F.col("l.n"), F.lit(1))).alias("duplicate_line_share"),
        (F.col("w.word_chars") / n).alias("word_length"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of every measure per language and source."""
    names = list(MEASURES)
    by_source = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in names])
    merged = lambda df, *by: df.groupBy(*by).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])
    by_lang = merged(by_source, "lang")
    overall = merged(by_lang, F.lit(1).alias("one"))
    a, b, c = by_source.alias("a"), by_lang.alias("b"), overall.alias("c")
    joined = (a.join(b, F.col("a.lang").eqNullSafe(F.col("b.lang")), "left")
              .join(c, F.col("c.one") == F.when(F.col("b.n") < MIN_GROUP, 1), "left"))
    columns = [F.col("a.lang"), F.col("a.source")]
    for m, spread in MEASURES.items():
        sketch = (F.when(F.col("a.n") >= MIN_GROUP, F.col(f"a.{m}"))
                  .when(F.col("b.n") >= MIN_GROUP, F.col(f"b.{m}")).otherwise(F.col(f"c.{m}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(spread))
        columns += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return joined.select(*columns)


def judge(docs: DataFrame) -> DataFrame:
    """The measures of every document and whether it is kept."""
    measured = materialize(measure(docs), "measures")
    limits = thresholds(measured).withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *MEASURES)


def filter_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge(read_table(spark, data_dir, "documents"))
