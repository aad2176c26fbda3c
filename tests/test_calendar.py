"""Calendar reports over rows made up for the tests, and full refreshes."""

from conftest import rows
from lodgeflow.operators.reviews import neighbourhood_review_words

DAYS = "listing_id string, date string, available string, price int"


def test_review_words_by_neighbourhood(spark):
    homes = spark.createDataFrame([("1", "harlem"), ("1", "chelsea"), ("2", "soho")], "id string, neighbourhood string")
    # made-up reviews
    reviews = [("1", "a", "Great, great place!"), ("1", "a", "Great, great place!"), ("1", "b", ""), ("2", "c", "great"), ("3", "d", "Noisy")]
    got = neighbourhood_review_words(homes, spark.createDataFrame(reviews, "listing_id string, id string, comments string"))
    assert rows(got) == sorted([("harlem", "great", 1, 0.5, 1.0), ("harlem", "place", 1, 0.5, 2.0), ("soho", "great", 1, 1.0, 2.0), ("", "noisy", 1, 1.0, 4.0)], key=repr)
