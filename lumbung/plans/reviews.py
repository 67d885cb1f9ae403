"""Review bombing, and reviews copied in full or nearly so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.similar import similar_sets
from lumbung.sources.tables import Sources, stored


def review_bombing(src: Sources, trailing_days: int = 7) -> DataFrame:
    """Per product and day: volume, low ratings, flags, imports and a trailing-week count.

    Reviews are first aggregated per (product, day); the trailing window then
    runs over at most one row per day of a product, so even the product with
    the most reviews keeps its window partition bounded by the calendar.
    """
    r = src.product_reviews.where(F.col("product_id").isNotNull() & F.col("reviewed_at").isNotNull())
    daily = r.groupBy("product_id", F.to_date("reviewed_at").alias("review_day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") <= 2).cast("long").alias("low_ratings"),
        C.count_true("is_flagged").alias("flagged"),
        F.count_if(F.col("review_source") == "api_import").cast("long").alias("api_imports"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    day_no = F.datediff("review_day", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("product_id").orderBy(day_no)
         .rangeBetween(-(trailing_days - 1), 0))
    return daily.select("product_id", "review_day", "reviews", "low_ratings", "flagged",
                        "api_imports", F.sum("reviews").over(w).cast("long").alias("trailing_7d"),
                        "avg_rating")


def duplicate_reviews(src: Sources) -> DataFrame:
    """(customer, product, exact text) posted under two or more review ids."""
    r = src.product_reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                                  & F.col("review_text").isNotNull())
    out = r.groupBy("customer_id", "product_id", "review_text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("review_id").alias("first_review_id"), F.max("review_id").alias("last_review_id"),
        C.count_true("is_flagged").alias("flagged_copies"),
        F.min("reviewed_at").alias("first_at"), F.max("reviewed_at").alias("last_at"))
    return out.where(F.col("copies") >= 2)


def near_copied_reviews(src: Sources, least: float = 0.8, min_words: int = 10) -> DataFrame:
    """Reviews whose three-word phrases are mostly those of another customer's review, with one such review.

    Reviews with the same phrases form a class, and only classes are compared.
    Of each class the reviews of the first and of the last customer stand for
    all: one of them is by somebody else than the author in question, if any is.
    """
    words = F.regexp_extract_all(F.lower("review_text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    three = lambda place: F.array_join(F.slice("words", place, 3), " ")
    texts = (src.product_reviews.where("customer_id IS NOT NULL").select("review_id", "product_id", "customer_id", "is_flagged", words.alias("words"))
             .where(F.size("words") >= min_words)
             .withColumn("phrases", F.sort_array(F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("words") - 2), three)))).drop("words"))
    reviews = stored(texts, "review-phrases")
    author = F.struct("customer_id", "review_id")
    classes = stored(reviews.groupBy("phrases").agg(F.min(author).alias("first"), F.max(author).alias("last"))
                     .withColumn("id", F.col("first.review_id")), "review-classes")
    itself = classes.select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    links = similar_sets(classes.select("id", "phrases"), least).union(itself)
    match = lambda end: F.struct(F.col(f"{end}.customer_id").alias("customer"), F.col(f"{end}.review_id").alias("review"), "similarity")
    matches = (links.join(classes.select(F.col("id").alias("other"), "first", "last"), "other")
               .groupBy("id").agg(F.min(match("first")).alias("low"), F.max(match("last")).alias("high")))
    other = F.when(F.col("low.customer") != F.col("customer_id"), F.col("low")).when(F.col("high.customer") != F.col("customer_id"), F.col("high"))
    return (reviews.join(classes.select("phrases", "id"), "phrases").join(matches, "id").withColumn("match", other).where("match IS NOT NULL")
            .select("review_id", "product_id", "customer_id", F.col("match.review").alias("matched_review_id"), "match.similarity", "is_flagged"))


def rating_distortion(src: Sources) -> DataFrame:
    """Per product: mean rating over all reviews against the mean without flagged reviews.

    A large positive or negative distortion means flagged (fake) reviews move
    the product's displayed rating.  Means are exact decimals rounded half up
    to 4 places; NULL when a product has no unflagged review.
    """
    r = src.product_reviews.where(F.col("product_id").isNotNull())
    clean = ~C.is_true("is_flagged")
    per = r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), C.count_true("is_flagged").alias("flagged_reviews"),
        F.sum("rating").alias("_sum"), F.sum(F.when(clean, F.col("rating"))).alias("_clean_sum"),
        F.count_if(clean).alias("_clean_n"))
    avg_all = C.round_ratio("_sum", "reviews", 4, "decimal(10,4)")
    avg_clean = C.round_ratio("_clean_sum", "_clean_n", 4, "decimal(10,4)")
    return per.select("product_id", "reviews", "flagged_reviews", avg_all.alias("avg_rating"),
                      avg_clean.alias("avg_rating_unflagged"),
                      (avg_all - avg_clean).cast("decimal(10,4)").alias("distortion"))
