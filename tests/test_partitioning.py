"""Results do not depend on how the work is split."""

from __future__ import annotations

from helpers import bag
from ledgerline.plans import fraud, loads


def test_results_independent_of_shuffle_partitions(spark, data_root):
    sf = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append((bag(loads.load_transactions_fact(spark, sf).collect()),
                         bag(fraud.fraud_report_restated(spark, sf).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1] == outs[2]
