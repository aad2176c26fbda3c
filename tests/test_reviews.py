import re

from conftest import rows

from lodgeflow.operators.reviews import neighbourhood_review_words


def test_words_are_counted_by_neighbourhood_at_once(spark):
    homes = spark.createDataFrame([("1", "old town"), ("2", "old town")], "id string, neighbourhood string")
    # Reviews made up for this test.
    said = spark.createDataFrame([("1", "a", "Quiet room"), ("2", "b", "quiet"), ("9", "c", "Loud")], "listing_id string, id string, comments string")
    words = neighbourhood_review_words(homes, said)
    assert rows(words.select("neighbourhood", "word", "reviews")) == [("", "loud", 1), ("old town", "quiet", 2), ("old town", "room", 1)]
    assert not re.search(r"keys=\[listing_id#\d+, word#", words._jdf.queryExecution().executedPlan().toString())
