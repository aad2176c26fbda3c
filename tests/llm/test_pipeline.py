"""The whole pipeline over documents with odd texts and with columns that its operators use themselves."""

import corpus_pipeline

NAMES = ["rate", "copies", "tokens", "toxicity", "_key", "_id", "_bundle", "domain_p", "n_replaced", "root"]


def test_stages_keep_all_columns(spark, data_root):
    words = "plain text about gardens rivers and the old stone bridge near the mill where children play every summer until late".split()
    # made-up documents: missing, empty and repeated texts, and one missing id
    texts = [None, "", "  \n", "one", " ".join(words), " ".join(words), *[" ".join(words[i:] + words[:i]) + f" number {i}" for i in range(1, 8)]]
    rows = [(None if i == 3 else i, text, "en", None, None, *[f"{name} of {i}" for name in NAMES]) for i, text in enumerate(texts)]
    shape = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    docs = spark.createDataFrame(rows, shape)
    given = {repr(tuple(r)) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns[: len(rows[0])] == ["doc_id", "text", "lang", "source", "n_chars", *NAMES], name
        left = {repr(tuple(r)[: len(rows[0])]) for r in docs.collect()}
        assert left <= given and len(left) >= 5, name
    assert docs.columns[-1] == "shard" and docs.filter("shard IS NULL").count() == 0
    assert docs.filter("text IS NULL").count() >= 1


def test_pipeline_of_an_empty_table(spark, data_root):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0 and docs.columns == ["doc_id", "text", "source", "shard"]
