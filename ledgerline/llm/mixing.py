"""Samples documents so that domains, languages and sources reach target weights.

A token budget flows down the tree domain - language - source by the weights of
each node's children. A child that holds fewer tokens than its share gives the
rest to its siblings, and only what no sibling can take returns to the level
above. Each leaf then takes a prefix, by tokens, of its documents in a seeded
random order; later epochs reorder and repeat them, up to ``epochs`` times.

Tokens are words. Documents without words weigh nothing and stay with the
prefix they fall into. Null languages and sources count as "unknown". Repeated
rows are separate documents, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ranks import with_positions
from ledgerline.llm.tables import read_table, words_of
from ledgerline.session import materialize

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Target weights; a child that is not named gets ``other`` before weights are normalised."""

    share: float = 0.5
    epochs: int = 2
    seed: int = 17
    other: float = 1.0
    domains: dict[str, float] = field(default_factory=lambda: {"short": 1.0, "article": 4.0, "long": 2.0})
    langs: dict[str, float] = field(default_factory=lambda: {"en": 4.0})
    sources: dict[str, float] = field(default_factory=dict)


def length_domain(tokens: Column) -> Column:
    """Domain by length of text, for corpora without a domain column."""
    return F.when(tokens < 100, "short").when(tokens < 2000, "article").otherwise("long")


def fill(budget: float, children: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Divide a budget by weight among children of limited capacity: name -> (weight, capacity)."""
    given = dict.fromkeys(children, 0.0)
    open_ = {name for name, (weight, capacity) in children.items() if weight > 0 and capacity > 0}
    while open_ and budget > 1e-9:
        total = sum(children[name][0] for name in open_)
        shares = {name: budget * children[name][0] / total for name in open_}
        full = {name for name in open_ if given[name] + shares[name] >= children[name][1]}
        for name in full or open_:
            got = min(shares[name], children[name][1] - given[name])
            given[name] += got
            budget -= got
        open_ = open_ - full if full else set()
    return given


def leaf_budgets(capacity: dict[tuple[str, str, str], float], budget: float, mix: Mixture) -> dict:
    """Tokens to take from each (domain, language, source).

    Leaves under a weight of 0 get nothing, so they count in no sum of capacities.
    """
    levels = (mix.domains, mix.langs, mix.sources)
    capacity = {leaf: tokens for leaf, tokens in capacity.items()
                if all(weights.get(name, mix.other) > 0 for weights, name in zip(levels, leaf, strict=True))}

    def divide(prefix: tuple[str, ...], amount: float) -> dict:
        weights = levels[len(prefix)]
        sums: dict[str, float] = {}
        for leaf, tokens in capacity.items():
            if leaf[:len(prefix)] == prefix:
                sums[leaf[len(prefix)]] = sums.get(leaf[len(prefix)], 0.0) + tokens
        shares = fill(amount, {name: (weights.get(name, mix.other), tokens) for name, tokens in sums.items()})
        if len(prefix) == 2:
            return {(*prefix, name): share for name, share in shares.items()}
        return {leaf: n for name, share in shares.items() for leaf, n in divide((*prefix, name), share).items()}

    return divide((), budget)


def mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """One row per document and epoch taken: its leaf, tokens and place in the leaf's sequence.

    Only the leaves' totals come to the driver; their number is that of the
    sources, not of the documents.
    """
    tokens = F.size(words_of(F.col("text"))).cast("long")
    leaf = ["domain", "lang", "source"]
    rows = materialize(
        docs.select("doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
                    F.coalesce("source", F.lit(UNKNOWN)).alias("source"), tokens.alias("tokens"))
        .withColumn("domain", length_domain(F.col("tokens"))), "mixing-rows")
    totals = {tuple(r[c] for c in leaf): r["n"] for r in rows.groupBy(*leaf).agg(F.sum("tokens").alias("n")).collect()}
    budgets = leaf_budgets({k: n * mixture.epochs for k, n in totals.items()},
                           mixture.share * sum(totals.values()), mixture)
    plan = docs.sparkSession.createDataFrame(
        [(*k, float(b), int(-(-b // max(totals[k], 1)))) for k, b in budgets.items()],
        "domain string, lang string, source string, budget double, epochs int")
    # One row per leaf, all of which have been at the driver; joining without a shuffle keeps no source in one task.
    shuffled = (rows.join(F.broadcast(plan.where("epochs > 0")), leaf)
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
                .withColumn("mixed", F.xxhash64(F.lit(mixture.seed), "epoch", "doc_id"))
                # Order of buckets equals order of (epoch, mixed).
                .withColumn("bucket", F.col("epoch") * 1024 + F.shiftright("mixed", 54) + 512))
    placed = with_positions(shuffled, leaf, "bucket", ["mixed", "doc_id"], F.col("tokens"))
    return placed.where("weight_before < budget").select(
        "doc_id", *leaf, "epoch", "tokens", F.col("weight_before").alias("tokens_before"), "budget")


def mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The chosen documents with their own columns, once per epoch taken.

    Documents without a ``doc_id`` are taken as often as the one of them taken most.
    """
    taken = mix(docs, mixture).groupBy(F.col("doc_id").alias("_id")).agg((F.max("epoch") + 1).alias("_times"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(read_table(spark, data_dir, "documents"))
