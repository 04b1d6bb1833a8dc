"""Checks of the result table against the message log it was filled from, and its repair.

A stored row belongs to the message at its source position; nothing else
identifies it.  Only messages that have stored rows are parsed, and repeated
rows are counted once with their number before they meet their message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.plans.messages import as_store_rows
from txnwatch.plans.tables import load
from txnwatch.schema import SOURCE_FIELDS, STORE, TXN_FIELDS
from txnwatch.session import work_dir

_POSITIONED = " AND ".join(f"{c} IS NOT NULL" for c in SOURCE_FIELDS)


def stored_with_messages(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct positioned rows with their number ``n`` and, in ``message``, the fields their message holds now.

    ``message`` is null when the log has no message at that position.
    """
    rows = stored.where(_POSITIONED).groupBy(*STORE.fieldNames()).agg(F.count("*").alias("n"))
    at = [messages[m] == rows[s] for m, s in zip(("topic", "partition", "offset"), SOURCE_FIELDS)]
    wanted = messages.join(rows.select(*SOURCE_FIELDS).distinct(), at, "left_semi")
    parsed = as_store_rows(wanted).select(*SOURCE_FIELDS, F.struct(*TXN_FIELDS).alias("message"))
    return rows.join(parsed, SOURCE_FIELDS, "left")


def reconcile(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic and partition: what is stored, repeated, altered, or without a message.

    Stored rows that lack any part of their position count as rows without a
    message, under a null topic and partition.
    """
    in_log = messages.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"), F.max("offset").alias("last_offset"))
    found = F.col("message").isNotNull()
    altered = found & ~F.struct(*TXN_FIELDS).eqNullSafe(F.col("message"))
    per_message = stored_with_messages(stored, messages).groupBy(*SOURCE_FIELDS).agg(
        F.bool_or(found).alias("found"), F.sum("n").alias("n"), F.sum(F.when(altered, F.col("n"))).alias("altered"))
    in_store = per_message.groupBy(F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition")).agg(
        F.count_if("found").alias("stored_messages"),
        F.sum(F.when(F.col("found"), F.col("n") - 1)).alias("extra_rows"),
        F.sum("altered").alias("altered_rows"),
        F.sum(F.when(~F.col("found"), F.col("n"))).alias("orphan_rows"),
        F.max(F.when(F.col("found"), F.col("src_offset"))).alias("last_stored_offset"),
    )
    adrift = stored.where(f"NOT ({_POSITIONED})").agg(F.count("*").alias("orphan_rows")).where("orphan_rows > 0")
    parts = in_log.unionByName(in_store, allowMissingColumns=True).unionByName(adrift, allowMissingColumns=True)
    counts = ["messages", "stored_messages", "extra_rows", "altered_rows", "orphan_rows"]
    return parts.groupBy("topic", "partition").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.max(c).alias(c) for c in ("last_offset", "last_stored_offset")])


def reconcile_store_with_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The result table audited against the message log, one row per partition."""
    return reconcile(load(spark, folder, "flagged_store"), load(spark, folder, "txn_topic"))


def repaired(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The table with one row per stored message, holding what its message says.

    Rows whose position is in no message stay once for each distinct content.
    Rows without a full position stay as often as they occur, since a repeat
    cannot be told from another transaction.  Repairing the result changes nothing.
    """
    rows = stored_with_messages(stored, messages)
    found = rows.where("message IS NOT NULL").dropDuplicates(SOURCE_FIELDS).select("message.*", *SOURCE_FIELDS)
    orphans = rows.where("message IS NULL").select(*STORE.fieldNames())
    return found.union(orphans).union(stored.where(f"NOT ({_POSITIONED})").select(*STORE.fieldNames()))


def repair_table(spark: SparkSession, table: str, messages: DataFrame) -> None:
    """Repair a Parquet table of the catalog in place.

    The repaired rows go to a new folder, which then becomes the table's
    location in one step.  A repair that fails before leaves the table as it was.
    """
    path = work_dir(spark, "stores/repaired")
    repaired(spark.table(table), messages).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def repair_result_table(spark: SparkSession, folder: str) -> DataFrame:
    """The result table, held in the catalog, after its repair from the message log."""
    path = work_dir(spark, "stores/result")
    load(spark, folder, "flagged_store").select(*STORE.fieldNames()).write.parquet(path)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    spark.catalog.createTable(table, path, "parquet", STORE)
    repair_table(spark, table, load(spark, folder, "txn_topic"))
    return spark.table(table)
