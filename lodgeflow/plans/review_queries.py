"""Review reports over the given tables, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.reviews import neighbourhood_review_words
from lodgeflow.plans import sqltext as q
from lodgeflow.plans.job_queries import CLEANED_REVIEWS_SQL, cleaned_listings_sql
from lodgeflow.plans.specs import LISTINGS, REVIEWS
from lodgeflow.plans.table_queries import read_raw


def words_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the reviews of every neighbourhood, and how much more often than elsewhere they occur."""
    return neighbourhood_review_words(*(s.clean(read_raw(spark, folder, s.name), dedupe=False) for s in (LISTINGS, REVIEWS)))


WORDS_BY_NEIGHBOURHOOD_SQL = f"""
WITH h AS (SELECT id, max(neighbourhood) AS neighbourhood FROM ({cleaned_listings_sql("listings", reduce=False)}) GROUP BY id),
r AS (SELECT id, any_value(listing_id) AS listing_id, any_value(comments) AS comments FROM ({CLEANED_REVIEWS_SQL}) GROUP BY id),
p AS (SELECT r.id, coalesce(h.neighbourhood, '') AS neighbourhood, comments FROM r LEFT JOIN h ON r.listing_id = h.id),
w AS (SELECT DISTINCT id, neighbourhood, unnest(string_split({q.normalize("comments")}, ' ')) AS word FROM p),
c AS (SELECT neighbourhood, word, count(*) AS reviews FROM w WHERE word <> '' GROUP BY ALL),
n AS (SELECT neighbourhood, count(*) AS here FROM p GROUP BY ALL),
t AS (SELECT word, sum(reviews) AS everywhere FROM c GROUP BY ALL)
SELECT neighbourhood, word, reviews, reviews / here AS share, (reviews / here) / (everywhere / (SELECT count(*) FROM p)) AS lift
FROM c JOIN n USING (neighbourhood) JOIN t USING (word)
"""
