"""Form intake as a stream: new rows, permanent per-email deduplication, and the
ledger plus message outbox of the intake workflow.

The keys seen so far are the state of the stream's checkpoint, which a batch that is
replayed after a crash finds as it was. It overwrites its own partition of
the output, so it reproduces the same rows instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.text import render_template
from opsframe.operators.constraints import assign_ids
from opsframe.session import materialize


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_new_rows(stream: DataFrame, key: str, out: str, checkpoint: str) -> StreamingQuery:
    """Emit each row once, by key, into a Parquet table (exactly once via the file sink log).

    Keys seen in earlier batches are held in the state store of the checkpoint.
    """
    return run_until_caught_up(stream.dropDuplicates([key]).writeStream.format("parquet").option("path", out),
                               checkpoint)


def first_arrivals(stream: DataFrame, key: str, order: str) -> DataFrame:
    """The stream with its state: for each non-null key the first row by ``order``, and the batches that saw it first and last.

    Spark's state store finds a batch's keys without reading the others, so a batch costs the same however
    many keys were ever seen. All rows of a batch have the same time, which a replay repeats.
    """
    return (stream.where(F.col(key).isNotNull()).select(key, order, F.struct("*").alias("row"), F.current_timestamp().alias("at"))
            .groupBy(key).agg(F.min_by("row", order).alias("row"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")))


def new_keys(batch: DataFrame) -> DataFrame:
    """Rows of those keys in a batch of ``first_arrivals`` that no batch before it had."""
    return batch.where("first_seen = last_seen").select("row.*")


def stream_dedup(stream: DataFrame, key: str, order: str, out: str, checkpoint: str) -> StreamingQuery:
    """Pass each key once, forever: ``(key, first_<order>)`` per new key, no expiry."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_keys(batch).select(key, F.col(order).alias(f"first_{order}")), out, batch_id)

    return run_until_caught_up(first_arrivals(stream.select(key, order), key, order).writeStream.outputMode("update").foreachBatch(process), checkpoint)


# Notification text of the intake workflow: one line per field, times in UTC.
INTAKE_MESSAGE = (
    "🆕 New Support Request!\n"
    "\n"
    "👤 Name: {name}\n"
    "📧 Email: {email}\n"
    "🔧 Type: {request_type}\n"
    "📝 Description: {description}\n"
    "🚨 Priority: {priority}\n"
    "🕐 Time: {submitted_at:yyyy-MM-dd HH:mm:ss}"
)

LEDGER_COLUMNS = ("id", "email", "name", "request_type", "priority", "status", "created_at")


def stream_intake(stream: DataFrame, ledger: str, outbox: str, checkpoint: str,
                  template: str = INTAKE_MESSAGE, key: str = "email", order: str = "row_id") -> StreamingQuery:
    """The intake workflow: for each new key, queue a message, then record a ledger row.

    Per batch: the earliest row of each key not in the ledger wins; it gets the
    next consecutive id; its message is written to the outbox, and only then its
    ledger row with status ``sent``. Both writes overwrite the batch's own
    partition, so a replay after a crash changes nothing. The ledger is created
    by its first write.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # Every batch notes the last id, for the next one.
        base = spark.read.parquet(f"{ledger}_ids/batch_id={batch_id - 1}").first()[0] if batch_id else 0
        fresh = materialize(new_keys(batch), "new-requests")  # the state is read once
        numbered = assign_ids(fresh, [order], "id", start=base + 1)
        _write_batch(numbered.select(key, render_template(template).alias("message")), outbox, batch_id)
        record = numbered.select("id", key, "name", "request_type", "priority",
                                 F.lit("sent").alias("status"), F.current_timestamp().alias("created_at"),
                                 F.col(order).alias(f"first_{order}"))
        _write_batch(record, ledger, batch_id)
        last = spark.read.parquet(f"{ledger}/batch_id={batch_id}").agg(F.max("id").alias("last_id"))
        _write_batch(last.select(F.coalesce("last_id", F.lit(base)).alias("last_id")), f"{ledger}_ids", batch_id)

    arrivals = first_arrivals(stream, key, order)
    return run_until_caught_up(arrivals.writeStream.outputMode("update").foreachBatch(process), checkpoint)
