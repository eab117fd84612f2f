"""ledgerline: a Spark-native bank-card warehouse loader and fraud reporter.

The library keeps four type 1 dimensions (clients, accounts, cards, terminals)
current, loads two insert-only facts (passport blacklist, card transactions)
from dated files, validates every batch, and reports three kinds of card
fraud: a bad passport, an expired contract, and operations in different cities
within one hour.

Every operator is a ``DataFrame -> DataFrame`` transformation that Spark plans
and runs; state lives in partitioned Parquet folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
