"""Profiles of the source data: shared identities and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.plans.fraud import PERIOD_END, terminal_cities
from ledgerline.plans.transactions import transactions_fact_frame
from ledgerline.sources.tables import BankTables


def shared_passports_frame(clients: DataFrame) -> DataFrame:
    rows = clients.where(F.col("passport_num").isNotNull())
    return (rows.groupBy("passport_num")
            .agg(F.count(F.lit(1)).alias("n_clients"),
                 F.array_sort(F.collect_list("client_id")).alias("client_ids"))
            .where(F.col("n_clients") >= 2))


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passport numbers held by more than one source client."""
    return shared_passports_frame(BankTables(spark, data_dir).clients)


def linked_groups_frame(clients: DataFrame) -> DataFrame:
    """Clients in components of two or more, linked by a shared passport or phone."""
    edges = (clients.where(F.col("passport_num").isNotNull())
             .select("client_id", F.concat(F.lit("p:"), "passport_num").alias("value"))
             .unionByName(clients.where(F.col("phone").isNotNull())
                          .select("client_id", F.concat(F.lit("t:"), "phone").alias("value"))))
    comp = connected_components(edges, "client_id", "value")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select("client_id", F.col("component").alias("group_id"), "group_size"))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of clients sharing a passport number or a phone."""
    return linked_groups_frame(BankTables(spark, data_dir).clients)


def approx_distinct_cards_frame(t: BankTables, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct cards per operation date and terminal city.

    A mergeable HyperLogLog sketch per group (``hll_sketch_agg``), combined
    map-side: small groups keep exact hash coupons, so they are counted
    without collision error; large ones have a relative standard error of
    about ``1.04 / sqrt(2 ** lg_config_k)`` (0.4% at the default).
    """
    lines = t.transactions.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
    cities = terminal_cities(t.terminals).select(
        F.col("file_dt").alias("_fd"), F.col("terminal_id").alias("_tid"), "terminal_city")
    joined = lines.join(cities, (F.col("file_dt") == F.col("_fd"))
                        & (F.col("terminal") == F.col("_tid")))
    return (joined.groupBy(F.to_date("trans_date").alias("trans_dt"), "terminal_city")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", lg_config_k))
                 .cast("double").alias("approx_cards")))


def approx_distinct_cards_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards used per operation date and terminal city."""
    return approx_distinct_cards_frame(BankTables(spark, data_dir))


def approx_percentiles_frame(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of successful amounts per operation type.

    ``percentile_approx`` returns amounts present in the group with a rank
    error of at most ``n / accuracy``.
    """
    ok = fact.where(F.col("oper_result") == "SUCCESS")
    agg = ok.groupBy("oper_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("oper_type", "n", *[F.col("_p")[i].cast("decimal(18,2)").alias(name)
                                          for i, name in enumerate(("p50", "p90", "p99"))])


def approx_amount_percentiles(spark: SparkSession, data_dir: str,
                              through: str = PERIOD_END) -> DataFrame:
    """Approximate amount percentiles of successful loaded operations per type."""
    t = BankTables(spark, data_dir)
    fact = transactions_fact_frame(t.transactions, t.cards, t.terminals, through)
    return approx_percentiles_frame(fact)
