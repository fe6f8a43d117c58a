"""Replicated change logs: the current customers from inserts, updates and deletes.

The newest change per customer decides, so the newest changes of any batches,
taken together, give the same table as the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key
from strata.operators.ordered import with_neighbour

#: Log positions whose changes of one customer are ordered in one task.
LSN_STRETCH = 1_000_000


def newest_changes(changes: DataFrame) -> DataFrame:
    """Per customer the change with the highest lsn, deletes included, so that
    a late change with a lower lsn can't revive a deleted customer."""
    return latest_by_key(changes, ["customer_id"], "lsn")


def current_customers(changes: DataFrame) -> DataFrame:
    """The current customer table from a replicated change log."""
    return newest_changes(changes).filter(F.col("op").isNull() | (F.col("op") != "D")).select(
        "customer_id", "name", "tier", "city", F.col("lsn").alias("last_lsn"), F.col("commit_ts").alias("updated_at"))


def customer_history(changes: DataFrame) -> DataFrame:
    """What each customer's data were, and when.

    One row per insert, update or loaded row, valid from its own commit until
    that of the customer's next change in log order; ``valid_to`` is NULL for
    what still holds.  A delete gives no row but ends the one before it.
    Changes delivered again count once.  The rows with NULL ``valid_to`` are
    the current customers.
    """
    once = changes.dropDuplicates(["lsn"])
    stretch = F.floor(F.col("lsn") / LSN_STRETCH)
    dated = with_neighbour(once, "customer_id", "lsn", stretch, ["commit_ts"], "next")
    return dated.filter(F.col("op").isNull() | (F.col("op") != "D")).select(
        "customer_id", "lsn", "name", "tier", "city", F.col("commit_ts").alias("valid_from"), F.col("next.commit_ts").alias("valid_to"))


CUSTOMER_HISTORY_SQL = """
SELECT customer_id, lsn, name, tier, city, commit_ts AS valid_from, valid_to FROM (
  SELECT *, lead(commit_ts) OVER (PARTITION BY customer_id ORDER BY lsn) AS valid_to
  FROM (SELECT DISTINCT ON (lsn) * FROM customer_replica)
) WHERE op IS DISTINCT FROM 'D'
"""
