"""Card turnover per day, city and operation type, with subtotals and a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.duckdb_sql import fact_cte
from ledgerline.plans.fraud import PERIOD_END, terminal_cities
from ledgerline.plans.transactions import transactions_fact_frame
from ledgerline.sources.tables import BankTables

# Operations, exact amounts and different clients on four levels: 3 is a day's city and
# operation type, 2 a day's city, 1 a day, 0 everything.
TURNOVER_REPORT_SQL = f"""
WITH {fact_cte(PERIOD_END)},
one_city AS (
    SELECT file_dt, terminal_id, min(terminal_city) AS city FROM terminal_snapshots
    GROUP BY ALL HAVING count(DISTINCT terminal_city) = 1),
op AS (
    SELECT CAST(trans_date AS DATE) AS day, city, oper_type, amt, client
    FROM fact LEFT JOIN one_city ON file_dt = load_dt AND terminal_id = terminal
    LEFT JOIN bank_cards USING (card_num) LEFT JOIN bank_accounts USING (account)
    WHERE oper_result = 'SUCCESS')
SELECT 3, day, city, oper_type, count(*), sum(amt), count(DISTINCT client) FROM op GROUP BY ALL
UNION ALL
SELECT 2, day, city, NULL, count(*), sum(amt), count(DISTINCT client) FROM op GROUP BY day, city
UNION ALL
SELECT 1, day, NULL, NULL, count(*), sum(amt), count(DISTINCT client) FROM op GROUP BY day
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), sum(amt), count(DISTINCT client) FROM op HAVING count(*) > 0
"""


def turnover_frame(fact: DataFrame, cards: DataFrame, accounts: DataFrame,
                   snapshots: DataFrame) -> DataFrame:
    """Successful operations of a fact, rolled up.

    Operations are summed per client first. These sums move once more, to one place
    per client, where each level has one row per group and client. So the distinct
    counts are plain counts, and the rows of the four levels stay where they are made.
    A terminal that its snapshot lists with several cities has none here.
    """
    city = (terminal_cities(snapshots).groupBy("file_dt", "terminal_id")
            .agg(F.min("terminal_city").alias("terminal_city"), F.count("*").alias("n"))
            .where("n = 1").select(F.col("file_dt").alias("load_dt"),
                                   F.col("terminal_id").alias("terminal"), "terminal_city"))
    owner = (cards.select("card_num", "account")
             .join(accounts.select("account", F.col("client").alias("client_id")), "account", "left")
             .select("card_num", "client_id"))
    keys = ["trans_dt", "terminal_city", "oper_type"]
    per_client = (fact.where(F.col("oper_result") == "SUCCESS")
                  .select("load_dt", "terminal", "card_num", F.to_date("trans_date").alias("trans_dt"), "oper_type", "amt")
                  .join(city, ["load_dt", "terminal"], "left").join(owner, "card_num", "left")
                  .groupBy(*keys, "client_id").agg(F.count("*").alias("n"), F.sum("amt").alias("amt")))
    levels = (per_client.repartition("client_id")
              .withColumn("level", F.explode(F.array(*[F.lit(n) for n in range(len(keys) + 1)])))
              .withColumns({key: F.when(F.col("level") > n, F.col(key)) for n, key in enumerate(keys)}))
    return (levels.groupBy("level", *keys, "client_id").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
            .groupBy("level", *keys).agg(F.sum("n").alias("n_operations"),
                                         F.sum("amt").cast("decimal(28,2)").alias("amount"),
                                         F.count("client_id").alias("n_clients")))


def turnover_report(spark: SparkSession, data_dir: str, through: str = PERIOD_END) -> DataFrame:
    """Turnover of all operations loaded through a date."""
    t = BankTables(spark, data_dir)
    fact = transactions_fact_frame(t.transactions, t.cards, t.terminals, through)
    return turnover_frame(fact, t.cards, t.accounts, t.terminals)
