"""Structured Streaming jobs over arriving orders, reviews, refunds and promo usage.

Every job keeps its progress and state in a checkpoint folder, so a restart
resumes where it stopped without losing or double-counting rows.  None of the
jobs sets a watermark by default: rows may arrive in any order and arbitrarily
late, and the final result must equal the same query over the whole table.
The price is state that grows with the number of keys; pass ``watermark`` to
bound it when a maximum lateness is known.

Sinks:

* append-only results (alerts, the de-duplicated feed) use Spark's Parquet
  file sink, which commits each micro-batch exactly once through its own log;
* updatable aggregates use ``KeyedTable``: each micro-batch adds the rows it
  changed, visible only once complete, and readers take the newest row of each
  key; a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumbung.functions import columns as C
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.sinks import exists, is_file, list_names
from lumbung.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of arriving Parquet files.

    ``folder/<table>.parquet`` may be a folder that receives new files, or a
    single file next to other tables' files.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", path.rstrip("/").rsplit("/", 1)[-1]).parquet(folder)
    return reader.parquet(path)


DAILY_SUMMARY_SCHEMA = ("date_key int, city string, orders bigint, flagged_orders bigint, "
                        "net_amount decimal(25,2), flagged_net_amount decimal(25,2), "
                        "fraud_rate decimal(5,4)")
REVIEW_BURST_SCHEMA = ("product_id bigint, window_start timestamp_ntz, reviews bigint, "
                       "low_ratings bigint, flagged bigint")


class KeyedTable:
    """A Parquet table updated by key; each micro-batch adds the rows it changed.

    Readers take the newest row of each key.  After every ``whole_every``
    batches the whole table is written too, so that readers never go further
    back than that, and a micro-batch costs on average what it changed and a
    small share of the table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, whole_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.whole_every = whole_every

    def _parts(self) -> list[str]:
        """What makes up the table: the last whole one and the changes since."""
        parts = sorted((n for n in list_names(self.spark, self.root)
                        if n.startswith("batch-") and exists(self.spark, f"{self.root}/{n}/_SUCCESS")), reverse=True)
        found = []
        for name in parts:
            found.append(name)
            if name.endswith("-whole"):
                break
        return found

    def _newest(self, parts: list[str]) -> DataFrame:
        stored = self.spark.read.schema(f"{self.schema}, _batch bigint")
        rows = stored.parquet(*(f"{self.root}/{name}" for name in parts))
        values = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*(c for c in rows.columns if c != "_batch"))

    def read(self) -> DataFrame:
        """The newest row of each key (an empty table before the first batch)."""
        parts = self._parts()
        return self._newest(parts) if parts else self.spark.createDataFrame([], self.schema)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch once, however often it is replayed; its keys are unique."""
        target = f"{self.root}/batch-{batch_id:012d}"
        if exists(self.spark, f"{target}/_SUCCESS"):
            return  # this batch was already applied before a restart
        rows = updates.withColumn("_batch", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").parquet(target)
        parts = self._parts()
        if len(parts) > self.whole_every:
            whole = self._newest(parts).withColumn("_batch", F.lit(batch_id).cast("long"))
            whole.write.mode("overwrite").parquet(f"{target}-whole")


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def daily_fraud_summary_stream(orders: DataFrame, sink: KeyedTable, checkpoint: str,
                               available_now: bool = True, watermark: str | None = None
                               ) -> StreamingQuery:
    """Daily flagged-order share and revenue per shipping city, kept up to date by key."""
    o = orders.where(F.col("shipping_city").isNotNull())
    if watermark:
        o = o.withWatermark("order_date", watermark)
    flagged = C.is_true("is_flagged")
    agg = o.groupBy(C.date_key("order_date").alias("date_key"),
                    F.col("shipping_city").alias("city")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(flagged).cast("long").alias("flagged_orders"),
        F.sum("net_amount").alias("_net"),
        F.sum(F.when(flagged, F.col("net_amount"))).alias("_flagged_net"))
    out = agg.select("date_key", "city", "orders", "flagged_orders",
                     F.coalesce("_net", F.lit(0)).cast("decimal(25,2)").alias("net_amount"),
                     F.coalesce("_flagged_net", F.lit(0)).cast("decimal(25,2)")
                     .alias("flagged_net_amount"),
                     C.flag_rate("flagged_orders", "orders").alias("fraud_rate"))
    w = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink.upsert))
    return _run(w, available_now)


def flagged_order_alerts_stream(orders: DataFrame, sink_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Every flagged order, written once to an alerts table."""
    alerts = orders.where(C.is_true("is_flagged")).select(
        "order_id", "customer_id", "order_date", "net_amount", "device_fingerprint", "ip_address",
        "shipping_city")
    w = (alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_path))
    return _run(w, available_now)


def review_bursts_stream(reviews: DataFrame, sink: KeyedTable, checkpoint: str,
                         min_reviews: int = 5, available_now: bool = True,
                         watermark: str | None = None) -> StreamingQuery:
    """Clock-hour windows of a product with at least ``min_reviews`` reviews."""
    r = reviews.where(F.col("product_id").isNotNull() & F.col("reviewed_at").isNotNull())
    if watermark:
        r = r.withWatermark("reviewed_at", watermark)
    agg = r.groupBy("product_id", F.window("reviewed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") <= 2).cast("long").alias("low_ratings"),
        C.count_true("is_flagged").alias("flagged"))
    out = (agg.where(F.col("reviews") >= min_reviews)
           .select("product_id", F.col("w.start").alias("window_start"), "reviews",
                   "low_ratings", "flagged"))
    w = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink.upsert))
    return _run(w, available_now)


def promo_usage_dedup_stream(usage: DataFrame, sink_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Each ``usage_id`` once; the set of seen ids lives in the checkpointed state."""
    clean = usage.dropDuplicates(["usage_id"])
    w = (clean.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_path))
    return _run(w, available_now)


def refund_account_alerts_stream(refunds: DataFrame, customers: DataFrame, sink_path: str,
                                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Refunds paid to an account other than the customer's own bank account.

    ``customers`` is a static table joined to each micro-batch.
    """
    c = customers.where(F.col("bank_account").isNotNull()).select("customer_id", "bank_account")
    r = refunds.where(F.col("refund_to_account").isNotNull())
    alerts = (r.join(c, "customer_id").where(F.col("refund_to_account") != F.col("bank_account"))
              .select("refund_id", "customer_id", "order_id", "refund_to_account", "bank_account",
                      "refund_amount", "is_flagged"))
    w = (alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_path))
    return _run(w, available_now)
