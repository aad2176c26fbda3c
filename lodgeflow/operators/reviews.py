"""Reports over guest reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import normalize_text


def neighbourhood_review_words(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Words used in the reviews of each neighbourhood: reviews, share and lift.

    Both tables are cleaned; a review counts once whatever its copies, and a
    word once for each review. ``share`` is the part of the neighbourhood's
    reviews that hold the word, ``lift`` that share divided by the word's share
    of all reviews. Reviews of unknown listings count under ``''``. Every review
    is placed before its words are counted, so a task holds one count for each
    word of a neighbourhood, not for each word of every listing.
    """
    # The empty word stands for the review itself, so one pass counts words and reviews.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(normalize_text("comments"), " ")))
    homes = listings.groupBy(F.col("id").alias("listing_id")).agg(F.max("neighbourhood").alias("neighbourhood"))
    placed = reviews.dropDuplicates(["id"]).join(homes, "listing_id", "left").select(F.coalesce("neighbourhood", F.lit("")).alias("neighbourhood"), F.explode(words).alias("word"))
    counted = placed.groupBy("neighbourhood", "word").agg(F.count("*").alias("reviews")).withColumn("everywhere", F.sum("reviews").over(Window.partitionBy("word")))
    whole = counted.filter("word = ''").select("neighbourhood", F.col("reviews").alias("here"), F.col("everywhere").alias("all"))
    share = F.col("reviews") / F.col("here")
    return counted.filter("word <> ''").join(whole, "neighbourhood").select(
        "neighbourhood", "word", "reviews", share.alias("share"), (share / (F.col("everywhere") / F.col("all"))).alias("lift"))
