"""Groups words with their spelling variants: one letter inserted, deleted or replaced.

Words are maximal runs of Latin letters, lower-cased in A-Z only. For ``TYPO_RATE``
to have variants to find in clean text, one occurrence in that many loses a letter,
chosen by a checksum of document and word; 0 turns this off.

Candidates come from PartEnum signatures. The letters of a word, with repeats, are a
binary vector (first a, second a, first b, ...); one edit changes at most two of its
elements. With the alphabet dealt to four groups, two groups at least stay as they
are, so near words agree on the letters of some two of them. An edit also leaves
either the first or the last half of the shorter word as it is, which joins each
signature and keeps anagrams apart. Words that share a signature are then compared
exactly, so nothing near is missed.

Null and empty texts have no words, repeated rows count again, and an empty table
gives an empty result. Long texts are read whole.
"""

from __future__ import annotations

from itertools import combinations
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table
from ledgerline.session import materialize

MIN_LETTERS = 6
MIN_COUNT = 5
# A form must occur this many times as often as its variant.
DOMINANCE = 5
TYPO_RATE = 199
# Letters by how common they are in European languages, so that dealing them in turn balances the groups.
_COMMON_FIRST = "enisratdhulcgmobpfvkwyzjxq" + "".join(map(chr, range(0xC0, 0x100)))
GROUPS = [_COMMON_FIRST[i::4] for i in range(4)]


def counted_words(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = (docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))
            .where(F.length("word") >= MIN_LETTERS))
    if typo_rate:
        h = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")).cast("binary"))
        shorter = F.overlay("word", F.lit(""), (h % F.length("word") + 1).cast("int"), F.lit(1))
        runs = runs.withColumn("word", F.when(h % typo_rate == 0, shorter).otherwise(F.col("word")))
    return (runs.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def signatures(words: DataFrame) -> DataFrame:
    """The words with each ``signature`` under which they can meet a near word.

    ``longer`` marks those under which the word expects one that is shorter by a letter.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    kept = {f"_g{i}": F.translate(letters, "".join(g for g in GROUPS if g != group), "") for i, group in enumerate(GROUPS)}
    sized = (words.withColumns(kept)
             .withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("_size", F.length("word") - F.col("longer").cast("int")))
    half = (F.col("_size") / 2).cast("int")
    shared = [F.xxhash64(F.lit(side), F.lit(i), F.lit(j), "_size", cut("word", half), f"_g{i}", f"_g{j}")
              for side, cut in enumerate((F.left, F.right)) for i, j in combinations(range(len(GROUPS)), 2)]
    return sized.select(*words.columns, "longer", F.explode(F.array(*shared)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``other``, ``other_n``."""
    signed = materialize(signatures(words), "signatures")
    other = signed.where("not longer").select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Of two words of one length, the smaller comes first; otherwise the longer one does.
    ordered = F.when(F.col("longer"), F.length("word") > F.length("other")).otherwise(F.col("word") < F.col("other"))
    pairs = (signed.join(other, "signature").where(ordered & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n").distinct())
    ends = F.explode(F.array(F.struct("word", "other", "other_n"),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(ends.alias("p")).select("p.*")


def with_roots(forms: DataFrame, longest: int) -> DataFrame:
    """Adds ``root``, the end of each word's chain of forms, which has at most ``longest`` steps."""
    roots = forms.withColumn("root", F.coalesce("form", "word"))
    reach = 1
    while reach < longest:
        onward = roots.where("form IS NOT NULL").select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = materialize(roots.join(onward, F.col("root") == F.col("_word"), "left")
                            .withColumn("root", F.coalesce("_root", "root")).drop("_word", "_root"), "roots")
        reach *= 2
    return roots


def group_variants(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """Every word with its form, the most frequent near word if it clearly dominates, and its root."""
    words = materialize(counted_words(docs, typo_rate), "words")
    near = near_words(words).groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("_best"))
    best_n = -F.col("_best.rank")
    dominant = best_n >= DOMINANCE * F.col("n")
    forms = materialize(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("_best.other")).alias("form"), F.when(dominant, best_n).alias("form_n")), "forms")
    most = forms.agg(F.max("n")).first()[0] or MIN_COUNT
    # Each step multiplies the count by DOMINANCE at least.
    return with_roots(forms, int(log(most / MIN_COUNT, DOMINANCE)) + 1).select("word", "form", "root", "n", "n_near", "form_n")


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_variants(read_table(spark, data_dir, "documents"))
