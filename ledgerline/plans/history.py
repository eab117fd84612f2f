"""Change histories of clients and of card owners, from dated copies of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.histories import Batches, in_force, overlapping, versions_of_states
from ledgerline.sources.tables import BankTables

CLIENT_PAYLOAD = S.DIM_CLIENTS.payload

# A version starts on each date whose values the date before did not have. It lasts until the
# first date that lacks them.
CLIENT_HISTORY_SQL = """
WITH day AS (SELECT file_dt, row_number() OVER (ORDER BY file_dt) AS n
             FROM (SELECT DISTINCT file_dt FROM client_snapshots)),
state AS (
    SELECT client_id, n, any_value(v) AS v FROM (
        SELECT DISTINCT client_id, n, {'a': last_name, 'b': first_name, 'c': patronymic, 'd': date_of_birth,
                                       'e': passport_num, 'f': passport_valid_to, 'g': phone} AS v
        FROM client_snapshots JOIN day USING (file_dt))
    GROUP BY client_id, n HAVING count(*) = 1),
version AS (
    SELECT client_id, v, min(n) AS first, max(n) AS last FROM (
        SELECT *, n - row_number() OVER (PARTITION BY client_id, v ORDER BY n) AS run FROM state)
    GROUP BY client_id, v, run)
SELECT client_id, (SELECT file_dt FROM day WHERE n = first),
       (SELECT file_dt FROM day WHERE n = last AND n < (SELECT max(n) FROM day)),
       v.a, v.b, v.c, v.d, v.e, v.f, v.g
FROM version
"""


def client_history_frame(copies: DataFrame) -> DataFrame:
    """One row per client and unbroken run of copies with the same values.

    ``valid_to`` is null while a version is still in force in the last copy. A
    client with different rows in one copy counts as absent from it.
    """
    numbered = Window.orderBy("file_dt")
    dates = copies.select("file_dt").distinct()  # one row per copy
    dates = dates.select("file_dt", F.row_number().over(numbered).alias("n"),
                         F.lead("file_dt").over(numbered).isNull().alias("is_last"))
    values = F.struct(*CLIENT_PAYLOAD)
    states = (copies.groupBy("client_id", "file_dt")
              .agg(F.min(values).alias("values"), F.max(values).alias("other"))
              .where(F.col("values").eqNullSafe(F.col("other"))).drop("other")
              .join(F.broadcast(dates), "file_dt"))
    by_client = Window.partitionBy("client_id").orderBy("n")
    goes_on = ((F.lag("n").over(by_client) == F.col("n") - 1)
               & F.lag("values").over(by_client).eqNullSafe(F.col("values")))
    runs = (states.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(by_client)))
    versions = runs.groupBy("client_id", "run").agg(
        F.min("file_dt").alias("valid_from"), F.max("file_dt").alias("last_dt"),
        F.max("is_last").alias("in_force"), F.min("values").alias("values"))
    return versions.select("client_id", "valid_from",
                           F.when(~F.col("in_force"), F.col("last_dt")).alias("valid_to"),
                           *[F.col(f"values.{c}").alias(c) for c in CLIENT_PAYLOAD])


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every client, with the dates on which it was in force."""
    return client_history_frame(BankTables(spark, data_dir).table("client_snapshots"))


# Each date's owner by plain joins; a row starts on each date whose owner the date before did not have.
CARD_OWNER_HISTORY_SQL = """
WITH day AS (SELECT file_dt, row_number() OVER (ORDER BY file_dt) AS n
             FROM (SELECT DISTINCT file_dt FROM card_snapshots)),
card AS (SELECT file_dt, card_num, any_value(a) AS a FROM (SELECT DISTINCT file_dt, card_num, {'v': account} AS a FROM card_snapshots)
         GROUP BY ALL HAVING count(*) = 1),
account AS (SELECT file_dt, account, any_value(c) AS c FROM (SELECT DISTINCT file_dt, account, {'v': client} AS c FROM account_snapshots)
            GROUP BY ALL HAVING count(*) = 1),
client AS (SELECT DISTINCT file_dt, client_id FROM client_snapshots),
state AS (SELECT n, card_num, a.v AS account_num, client_id
          FROM day JOIN card USING (file_dt) LEFT JOIN account ON account.file_dt = day.file_dt AND account = a.v
          LEFT JOIN client ON client.file_dt = day.file_dt AND client_id = c.v),
run AS (SELECT *, n - row_number() OVER (PARTITION BY card_num, account_num, client_id ORDER BY n) AS run FROM state)
SELECT card_num, (SELECT file_dt FROM day WHERE n = min(run.n)),
       (SELECT file_dt FROM day WHERE n = max(run.n) AND n < (SELECT max(n) FROM day)), account_num, client_id
FROM run GROUP BY card_num, account_num, client_id, run
"""


def _links(copies: DataFrame, key: str, link: str, batches: Batches) -> DataFrame:
    """The versions of what each key refers to; a date on which its rows differ has none."""
    value = F.struct(link)
    states = (copies.withColumn("batch", batches.number("file_dt")).where("batch > 0")
              .groupBy(key, "batch").agg(F.min(value).alias("v"), F.max(value).alias("other"))
              .where(F.col("v").eqNullSafe(F.col("other"))))
    return versions_of_states(states.select(key, "batch", F.col(f"v.{link}").alias(link)), key)


def card_owner_history_frame(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card and unbroken run of copies with the same account and client.

    The three tables become histories first, of about one row per key, and only
    their validity spans are intersected. Dates on which the account has no known
    client get a null. ``valid_to`` is null while the owner is still in force.
    """
    batches = Batches(tuple(sorted(r[0] for r in cards.select("file_dt").distinct().collect())))  # one row per copy
    if not batches.dates:
        return cards.select("card_num", F.col("file_dt").alias("valid_from"), F.col("file_dt").alias("valid_to"),
                            F.col("account").alias("account_num"), F.lit(None).cast("string").alias("client_id"))
    known = clients.select("client_id", batches.number("file_dt").alias("batch")).where("batch > 0").distinct()
    owned = overlapping(_links(accounts, "account", "client", batches),
                        in_force(versions_of_states(known.withColumn("there", F.lit(True)), "client_id"), "client_id"),
                        "client", "client_id")
    held = _links(cards, "card_num", "account", batches)
    owned = owned.select(F.col("account").alias("_account"), F.col("client").alias("client_id"), F.col("born").alias("_b"),
                         F.col("gone").alias("_g"))
    spans = (held.join(owned, (F.col("account") == F.col("_account")) & (F.col("_b") < F.col("gone")) & (F.col("born") < F.col("_g")), "left")
             .withColumns({"_b": F.when(F.col("_b").isNotNull(), F.greatest("_b", "born")),
                           "_g": F.when(F.col("_g").isNotNull(), F.least("_g", "gone"))}))
    in_order = Window.partitionBy("card_num", "born").orderBy("_b")
    unknown = F.lit(None).cast("string")

    def span(first: Column, end: Column, client: Column) -> Column:
        return F.struct(first.alias("first"), end.alias("end"), client.alias("client_id"))

    spans = spans.withColumns({"_before": F.coalesce(F.lag("_g").over(in_order), F.col("born")),
                               "_is_last": F.lead("_b").over(in_order).isNull()})
    # Each client's span, the gap before it, and the gap after the last one. Without any client there is one gap.
    pieces = F.array(span(F.col("_before"), F.coalesce("_b", "gone"), unknown),
                     span(F.col("_b"), F.col("_g"), F.col("client_id")),
                     span(F.col("_g"), F.when(F.col("_is_last") & F.col("_b").isNotNull(), F.col("gone")), unknown))
    runs = (spans.select("card_num", F.col("account").alias("account_num"), F.explode(pieces).alias("p"))
            .select("card_num", "account_num", "p.*").where("first < end"))
    return runs.select("card_num", batches.date("first").alias("valid_from"),
                       F.when(F.col("end") <= batches.last, batches.date(F.col("end") - 1)).alias("valid_to"),
                       "account_num", "client_id")


def card_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account and client each card belonged to, and on which dates."""
    t = BankTables(spark, data_dir)
    return card_owner_history_frame(t.table("card_snapshots"), t.table("account_snapshots"), t.table("client_snapshots"))
