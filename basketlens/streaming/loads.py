"""Continuous loading of the tills' feeds into receipts and checks.

Each micro-batch of a feed is typed, judged (which rows may be loaded, and why
the others may not) and stored once; the enlarged tables and the quarantine
are read from what all committed batches stored.  All output goes through
``BatchLog``, so a batch retried after a failure writes nothing twice.

Files may reach the stream in any order.  Of several feed rows with the same
new transaction id the one that arrived first at the shop's server (loaded_at,
feed_file, feed_line) becomes the receipt, whichever batch held it; the others
are key conflicts.

Lines wait until their receipt is known, so a line may arrive before its
header.  Lines still waiting when the feed ends are orphans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.feeds import (
    CHECK_COLUMNS,
    FEED_KEY,
    RECEIPT_COLUMNS,
    Conformed,
    conform_check_feed,
    conform_receipt_feed,
    judged,
    judged_lines,
    known_ids,
)
from basketlens.streaming.activity import BATCH_BYTES, parquet_stream, run_to_end
from basketlens.streaming.batchlog import BatchLog
from basketlens.tables import FEED_SCHEMAS, SCHEMAS

#: Runs of a stream that can end after the same batch.
RUN_ENDS = 10_000
#: The stored part of each batch: its typed rows, each with the reason why it is not loaded, if any.
ROWS = "rows"


def feed_stream(spark, path: str, feed: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A feed's Parquet files read as a stream with the feed's schema."""
    return parquet_stream(spark, path, FEED_SCHEMAS[feed], batch_bytes)


def _judged_schema(feed: str, table: str) -> T.StructType:
    position = [f for f in FEED_SCHEMAS[feed].fields if f.name in (*FEED_KEY, "loaded_at")]
    return T.StructType([*position, *SCHEMAS[table].fields]).add("reason", "string").add("column_name", "string")


RECEIPT_ROWS = _judged_schema("receipt_feed", "receipts")
CHECK_ROWS = _judged_schema("check_feed", "checks")


def _first_arrivals(rows: DataFrame) -> DataFrame:
    arrival = Window.partitionBy("transaction_id").orderBy("loaded_at", *FEED_KEY)
    return rows.where(F.col("reason").isNull()).withColumn("_place", F.row_number().over(arrival)).where("_place = 1").drop("_place")


def current_receipts(base: DataFrame, log: BatchLog) -> DataFrame:
    """``base`` with the new receipts of all batches so far."""
    return base.select(*RECEIPT_COLUMNS).unionByName(_first_arrivals(log.read(ROWS, RECEIPT_ROWS)).select(*RECEIPT_COLUMNS))


def receipt_quarantine(log: BatchLog) -> DataFrame:
    """The feed rows of all batches so far that are no receipts, with the reason and the column at fault."""
    rows = log.read(ROWS, RECEIPT_ROWS)
    later = rows.where(F.col("reason").isNull()).join(_first_arrivals(rows).select(*FEED_KEY), FEED_KEY, "left_anti")
    later = later.withColumns({"reason": F.lit("key_conflict"), "column_name": F.lit("transaction_id")})
    kept = [*FEED_KEY, "loaded_at", "reason", "column_name"]
    return rows.where(F.col("reason").isNotNull()).select(*kept).unionByName(later.select(*kept))


def stream_receipt_feed_load(base_receipts: DataFrame, feed: DataFrame, log: BatchLog, checkpoint: str) -> DataFrame:
    """Run the receipt feed stream to its end; returns the enlarged receipts.

    The quarantine is also written to a folder ``quarantine-<run>`` beside the
    log's batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        new = conform_receipt_feed(batch.join(log.read(ROWS, RECEIPT_ROWS).select(*FEED_KEY), FEED_KEY, "left_anti"))
        rows = new.typed.join(known_ids(base_receipts, new.rows), "transaction_id", "left")
        log.write(batch_id, {ROWS: judged(rows, F.col("_known").isNotNull(), "key_conflict", RECEIPT_COLUMNS)})

    run_to_end(feed, handle, checkpoint)
    receipt_quarantine(log).write.parquet(f"{log.root}/quarantine-{uuid.uuid4().hex}")
    return current_receipts(base_receipts, log)


def stream_check_feed_load(
    base_checks: DataFrame, receipts: DataFrame, feed: DataFrame, log: BatchLog, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Run the line feed stream to its end against ``receipts`` (which may
    still grow while lines arrive); returns the enlarged checks and the
    orphan lines left at the end.  Orphans and lines that cannot be typed are
    also written to a folder ``quarantine-<run>`` beside the log's batches.

    Lines whose header came after them are stored at the end of the run, in a
    log of their own (``late``) that also holds what is still waiting then.
    """
    spark = base_checks.sparkSession
    late_log = BatchLog(spark, f"{log.root}/late")

    def run_ends() -> tuple[int, list[int]]:
        """The number that the next batch will have at least, and the ends of runs since the latest batch."""
        following = max(log.batches(), default=-1) + 1
        return following, [n for n in late_log.batches() if n // RUN_ENDS == following]

    def waiting() -> DataFrame:
        following, ends = run_ends()
        if ends:
            rows = late_log.read_batch(ends[-1], ROWS, CHECK_ROWS)
        elif following:
            rows = log.read_batch(following - 1, ROWS, CHECK_ROWS)
        else:
            rows = spark.createDataFrame([], CHECK_ROWS)
        return rows.where("reason = 'orphan'")

    def asked_again() -> DataFrame:
        return waiting().drop("reason").withColumn("column_name", F.lit(None).cast("string"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        new = conform_check_feed(batch.join(log.read(ROWS, CHECK_ROWS).select(*FEED_KEY), FEED_KEY, "left_anti"))
        log.write(batch_id, {ROWS: judged_lines(Conformed(new.typed.unionByName(asked_again())), receipts)})

    run_to_end(feed, handle, checkpoint)
    # Headers may have come after the last line file.
    following, ends = run_ends()
    late_log.write(following * RUN_ENDS + len(ends), {ROWS: judged_lines(Conformed(asked_again()), receipts)})
    stored = log.read(ROWS, CHECK_ROWS).unionByName(late_log.read(ROWS, CHECK_ROWS))
    orphans = waiting()
    quarantine = stored.where("reason = 'unparseable'").unionByName(orphans)
    quarantine.select(*FEED_KEY, "loaded_at", "reason", "column_name").write.parquet(f"{log.root}/quarantine-{uuid.uuid4().hex}")
    return base_checks.select(*CHECK_COLUMNS).unionByName(stored.where("reason is null").select(*CHECK_COLUMNS)), orphans
