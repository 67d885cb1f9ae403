"""CSV feeds dropped next to the operational database: promo codes, complaints, IP/device log.

Each feed is optional.  A present feed is read (with its declared schema when
one is known, else with an inferred one) and staged as Parquet so later steps
never re-parse the CSV; an absent feed is skipped without error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lumbung.schemas import ddl

# The promo feed has no promo_id or is_active column; dates are yyyy-MM-dd.
PROMO_FEED_SCHEMA = ddl([
    ("promo_code", "string"), ("description", "string"), ("discount_type", "string"),
    ("discount_value", "decimal(15,2)"), ("min_purchase", "decimal(15,2)"),
    ("max_discount", "decimal(15,2)"), ("usage_limit_total", "int"),
    ("usage_limit_per_user", "int"), ("valid_from", "date"), ("valid_until", "date"),
    ("can_stack", "boolean"), ("created_by", "string"),
])

FEEDS = {
    "promo_codes": PROMO_FEED_SCHEMA,
    "customer_complaints": None,  # columns unknown: inferred
    "ip_device_log": None,        # columns unknown: inferred
}
FREE_TEXT = {"customer_complaints"}


def read_feed(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.csv`` (header row, empty field = NULL).

    Only feeds with free text may have line breaks within a field; the others
    can be split, so that many tasks read one large file.

    Raises ``FileNotFoundError`` when the file is absent.
    """
    reader = spark.read.option("header", True).option("multiLine", name in FREE_TEXT).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    try:
        df = reader.csv(f"{folder.rstrip('/')}/{name}.csv")
        df.schema  # resolves the path now, so a missing file fails here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"{folder}/{name}.csv") from exc
        raise
    return df


def stage_feed(df: DataFrame, path: str) -> DataFrame:
    """Write a feed as Parquet (replacing an earlier stage) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_csv_feeds(spark: SparkSession, folder: str, stage_dir: str,
                   feeds: dict | None = None) -> DataFrame:
    """Read and stage every present feed; one row per present feed with its row count."""
    rows = []
    for name, schema in (feeds or FEEDS).items():
        try:
            df = read_feed(spark, folder, name, schema)
        except FileNotFoundError:
            continue
        staged = stage_feed(df, f"{stage_dir.rstrip('/')}/{name}")
        rows.append((name, staged.count()))
    return spark.createDataFrame(rows, "feed_name string, row_count bigint")
