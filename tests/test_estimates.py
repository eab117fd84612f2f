"""Jobs without an exact statement, checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import fraud, loads, profiles, watermarks
from ledgerline.sources.tables import BankTables


def test_distinct_cards_within_five_percent(spark, sf001):
    t = BankTables(spark, sf001)
    est = profiles.approx_distinct_cards_per_city_day(spark, sf001)
    cities = fraud.terminal_cities(t.terminals).select(
        F.col("file_dt").alias("_fd"), F.col("terminal_id").alias("_tid"), "terminal_city")
    lines = t.transactions.where("trans_date is not null and card_num is not null")
    exact = (lines.join(cities, (F.col("file_dt") == F.col("_fd"))
                        & (F.col("terminal") == F.col("_tid")))
             .groupBy(F.to_date("trans_date").alias("trans_dt"), "terminal_city")
             .agg(F.count_distinct("card_num").alias("n")))
    j = exact.join(est, ["trans_dt", "terminal_city"], "full_outer")
    assert j.where(F.col("n").isNull() | F.col("approx_cards").isNull()).count() == 0
    worst = j.select(F.max(F.abs(F.col("approx_cards") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05


def test_percentiles_within_rank_error(spark, sf001):
    p = profiles.approx_amount_percentiles(spark, sf001)
    fact = loads.load_transactions_fact(spark, sf001).where("oper_result = 'SUCCESS'")
    w = Window.partitionBy("oper_type").orderBy("amt")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = fact.select("oper_type", "amt", F.rank().over(w).alias("lo"),
                         F.count(F.lit(1)).over(whole).alias("n"))
    spans = (ranked.groupBy("oper_type", "amt", "n")
             .agg(F.min("lo").alias("lo"), F.count(F.lit(1)).alias("c"))
             .withColumn("hi", F.col("lo") + F.col("c") - 1))
    assert p.select(F.sum("n")).first()[0] == fact.count()
    for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        chk = p.select("oper_type", F.col(c).alias("amt")).join(spans, ["oper_type", "amt"], "left")
        slack = 0.01 * F.col("n") + 1
        bad = chk.where(F.col("lo").isNull() | (F.col("lo") - q * F.col("n") > slack)
                        | (q * F.col("n") - F.col("hi") > slack))
        assert bad.count() == 0, c


def test_skip_decisions_equal_sequential_runs(spark, sf001):
    runs = [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in range(28)]
    runs += [dt.date(2025, 6, 10), dt.date(2025, 6, 20), dt.date(2025, 6, 29)]
    got = {(r["run_no"], r["feed"]): r["action"]
           for r in watermarks.skip_loaded_batches(spark, sf001, runs).collect()}
    t = BankTables(spark, sf001)
    present = {(r["feed"], r["file_dt"]) for r in watermarks.feed_file_dates(t).collect()}
    want = {}
    for feed in ("terminals", "passport_blacklist", "transactions"):
        mark = dt.date(1800, 1, 1)
        for i, d in enumerate(runs, start=1):
            if (feed, d) in present and d > mark:
                want[(i, feed)] = "load"
                mark = d
            else:
                want[(i, feed)] = "skip"
    assert got == want
