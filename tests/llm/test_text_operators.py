"""Text operators against plain versions of themselves. All texts, names and numbers are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm import jaccard, repeats
from lodgeflow.llm.decontaminate import benchmark_leaks, without_leaks
from lodgeflow.llm.jaccard import near_duplicates, one_of_each
from lodgeflow.llm.mixing import fit_rates, mixed, with_rates
from lodgeflow.llm.pretokens import encode_texts
from lodgeflow.llm.repeats import without_repeats
from lodgeflow.llm.sharding import balanced_shards, longest_first, with_shards
from lodgeflow.llm.surrogates import pseudonymized
from lodgeflow.llm.topk import exact_top_k
from lodgeflow.llm.toxicity import toxicity_scores
from lodgeflow.llm.wavelet import WaveletMatrix, shard_documents, write_token_shards
from lodgeflow.llm.wrappers import extracted_text, main_text

DOCS = "doc_id long, text string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows():
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [None, "", "  \n", "one two", "ONE  two", " ".join(base), " ".join(base)]
    for edits in range(1, 25):
        copy = list(base)
        for _ in range(edits % 6):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, rng.randrange(3, 200))) for _ in range(30)]
    texts.append(" ".join(words(rng, 30_000, 10**6)))
    return list(enumerate(texts))


def components(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return sorted((i, len(sets[i]), root[i]) for i in sets)


def test_near_duplicates_match_all_pairs(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows, DOCS)
    found = near_duplicates(df).select("doc_id", "n_shingles", "component_id")
    expected = components(rows)
    assert sorted(map(tuple, found.collect())) == expected
    kept = {r.doc_id for r in one_of_each(df.withColumn("node", F.lit(1))).collect()}
    assert kept == {c for _, _, c in expected}


def test_altered_copies_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(8)
    base, rows = words(rng, 120, 10**6), []
    for i in range(150):
        copy = list(base)
        for place in rng.sample(range(0, 120, 10), 3 + i % 3):
            copy[place] = f"own{i}x{place}"
        rows.append((i, " ".join(copy)))
    compared, measured = [], jaccard._measured
    monkeypatch.setattr(jaccard, "_measured", lambda pairs, profiles: compared.append(pairs.count()) or measured(pairs, profiles))
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == components(rows)
    assert sum(compared) < 5 * len(rows)


def test_unlike_texts_stay_whatever_their_ids(spark):
    a, b, c = (" ".join(words(random.Random(i), 40)) for i in range(3))
    rows = [(None, a), (None, b), (None, b + " end"), (5, a + " end"), (7, b), (7, c), (8, c + " end")]
    kept = one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(5, a + " end"), (7, b), (7, c)])


def test_empty_tables_give_no_rows(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates(none).count() == without_repeats(none).count() == balanced_shards(none, 4).count() == pseudonymized(none, "k").count() == 0
    assert benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert extracted_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(none, labels, ["toxic"]).count() == 0


def without_repeated_windows(rows, length):
    texts, expected = [(i, (t or "").encode()) for i, t in rows], []
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected.append((i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(expected)


def test_repeated_strings_match_counting_every_window(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("ab") for _ in range(rng.randrange(60)))) for i in range(200)] + [(900, None), (901, ""), (902, "xyzé" * 40), (902, "xyzé" * 40)]
    found = without_repeats(spark.createDataFrame(rows, DOCS), 12).drop("kept")
    assert sorted(map(tuple, found.collect())) == without_repeated_windows(rows, 12)


def test_partly_equal_texts_are_not_spread_into_every_window(spark, monkeypatch):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    base, rows = letters(3_000), [(0, "ab" * 300)]
    for i in range(1, 40):
        start = rng.randrange(2_500)
        rows.append((i, letters(150) + base[start : start + rng.randrange(150, 500)] + letters(150)))
    sizes, stored = [], repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, label: sizes.append(df.count()) or stored(df, label))
    found = without_repeats(spark.createDataFrame(rows, DOCS), 200).drop("kept")
    assert sorted(map(tuple, found.collect())) == without_repeated_windows(rows, 200)
    assert sum(sizes) < sum(len(t) for _, t in rows) / 5


def test_questions_with_other_values_are_found(spark):
    items = spark.createDataFrame([(1, "A train leaves Boston at 60 km and then Alice walks 60 km more toward the quiet river"), (2, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "First. A train leaves Boston at 60 km and then Alice walks 60 km more toward the quiet river."),
        (2, "a train leaves London at 75 km and then Robert walks 75 km more toward the quiet river"),
        (3, "a train leaves London at 75 km and then Robert walks 80 km more toward the quiet river"),
        (4, "The train leaves and then walks toward the river"), (5, None), (6, "")], DOCS)
    found = benchmark_leaks(docs, items)
    assert sorted((r.doc_id, r.same_values) for r in found.collect()) == [(1, True), (2, False)]
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_short_and_changed_questions_are_found_anywhere(spark):
    rng = random.Random(6)
    plain = lambda n: " ".join("".join(rng.choice("bcdfgklmnprst") for _ in range(7)) for _ in range(n))
    long, thirds = plain(300), [plain(12) for _ in range(3)]
    items = spark.createDataFrame([
        (1, "What is the capital of France?"), (2, "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"), (3, "12 + 7 + 5 + 9 + 1 + 30 + 8 + 2 + 6 = ?"),
        (4, "a shop sells 5 pens and 3 books to every child"), (5, long), (6, f"{thirds[0]} then {thirds[1]} then {thirds[2]}")], "item_id long, text string")
    rows = [(k, f"{'so ' * k}Anna has 5 apples. Anna buys 3 more. How many apples does Anna have?") for k in range(4)]
    rows += [(10, "Quiz: what is the capital of France? Paris"), (11, "what is the capital of Spain"), (12, "so 12 + 7 + 5 + 9 + 1 + 30 + 8 + 2 + 6 = 80"), (13, "12 - 7 + 5 + 9 + 1 + 30 + 8 + 2 + 6"),
             (14, "a shop sells 4 pens and 4 books to every child"), (15, "first " + " ".join(long.split()[100:200])), (16, f"{thirds[0]} and then {thirds[1]} and then {thirds[2]}")]
    found = benchmark_leaks(spark.createDataFrame(rows, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [
        *[(k, 2, False) for k in range(4)], (10, 1, True), (12, 3, True), (14, 4, False), (15, 5, True), (16, 6, True)]


def test_repetitive_text_and_short_questions_with_new_numbers(spark):
    phrase = "seven quiet painters carry 5 heavy ladders across the old bridge "
    items = spark.createDataFrame([(1, phrase + "while 9 children watch them from a boat"), (2, "How many legs do 7 spiders have?"), (3, "is 4 more than 4 or not")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, phrase * 3000), (2, "Quiz. How many legs do 9 spiders have? Count them."), (3, "how many legs do nine spiders have"),
        (4, "is 6 more than 6 or not"), (5, "is 6 more than 7 or not")], DOCS)
    found = sorted((r.doc_id, r.item_id, r.same_values) for r in benchmark_leaks(docs, items).collect())
    assert found == [(1, 1, True), (2, 2, False), (4, 3, False)]


def test_surrogates_keep_type_and_links(spark):
    docs = spark.createDataFrame([
        (1, "Mrs. Anna Smith, anna@x.org, +1 (286) 555-5136, anna@x.org", 0), (2, "anna@x.org or bob@x.org, 10.2.3.4", 0), (3, "clean 2024-01-02", 0), (4, None, 0)],
        DOCS + ", n_replaced int")
    found = {r.doc_id: r for r in pseudonymized(docs, "key").collect()}
    first, second = found[1].text.split(", "), found[2].text.split(", ")
    assert first[0].startswith("Mrs. ") and "Smith" not in first[0] and first[2].startswith("+1 (") and len(first[2]) == 17
    assert first[1] == first[3] == second[0].split(" or ")[0] != second[0].split(" or ")[1]
    assert "anna@x.org" not in found[1].text and found[1].n_replaced == 4
    assert (found[3].text, found[4].text) == ("clean 2024-01-02", None)


def test_secrets_of_any_characters_are_replaced(spark):
    # all secrets are made up for this test
    secrets = ["********", "------", "пароль", "Κωδικός", "密码密码密码", "hunter22", "+++++++", *[f"{c}-----" for c in "0123456789"]]
    heads = ["password: ", "Password: ", "API_KEY=", "Token = "]
    docs = spark.createDataFrame([(i, heads[i % 4] + s) for i, s in enumerate(secrets)], DOCS)
    found = {r.doc_id: r for r in pseudonymized(docs, "key").collect()}
    new = [found[i].text.removeprefix(heads[i % 4]) for i in range(len(secrets))]
    assert all(r.n_replaced == 1 for r in found.values()) and len(set(new)) == len(secrets) and not set(new) & set(secrets)


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(300)] + [(300, None), (320, [float("nan")] * 4), (7, [0.5] * 4), (7, [0.5] * 4)]
    good = [(i, np.floor(64 * np.array(v, np.float64)).astype(int)) for i, v in rows if v and np.isfinite(v).all()]
    expected = []
    for q, (i, v) in enumerate(good):
        if i % 20 == 0:
            best = sorted((-int(v @ w), j) for p, (j, w) in enumerate(good) if p != q)[:20]
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_shards_are_level_and_keep_equal_texts_together(spark):
    assert longest_first({1: 7, 2: 5, 3: 4, 4: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0}
    rows = [(i % 90, f"text {i % 70} " * (i % 9)) for i in range(400)] + [(None, None)]
    df = spark.createDataFrame(rows, DOCS)
    found = balanced_shards(df, 4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == 401 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    per_text = with_shards(df, 4).groupBy("text").agg(F.count_distinct("shard").alias("n"))
    assert per_text.filter("n > 1").count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_own(tokenizer):
    rng = random.Random(1)
    texts = ["", "'s it's 'tis 'sx I'M", "a \n b\n\n ", "日本語 😀😀 a😀", "<|endoftext|> a", "a <|endoftext|> b", "<|endoftext|><|endoftext|>"]
    texts += ["".join(rng.choice("ab 's'trelvmd  \n\t1!é 😀") for _ in range(rng.randrange(30))) for _ in range(2000)]
    plain = Tokenizer.from_file(tokenizer)
    ids, sizes = encode_texts(pa.array([*texts, None]), tokenizer)
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert all(part.tolist() == e.ids for part, e in zip(parts, plain.encode_batch(texts, add_special_tokens=False)))
    assert len(parts[5]) == 4


def test_wavelet_matrix_answers_like_a_list(spark, scratch, tokenizer):
    tokens = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(tokens)
    assert (matrix.decode() == tokens).all()
    for i in (0, 511, 512, 2999):
        token = int(tokens[i])
        rank = int((tokens[:i] == token).sum())
        assert (matrix.access(i), matrix.rank(token, i), matrix.select(token, rank)) == (token, rank, i)
    docs = spark.createDataFrame([(3, "hello world"), (1, None), (2, "a")], DOCS)
    write_token_shards(docs, f"{scratch}/tokens", tokenizer, 2)
    found = sorted(map(tuple, shard_documents(spark.read.parquet(f"{scratch}/tokens")).collect()))
    assert [r[:3] for r in found] == [(1, 0, 1), (2, 1, 2), (3, 3, 3)]


def test_toxic_texts_are_told_apart_on_unseen_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join([*words(rng, 60), *(["vileword"] * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    scored = toxicity_scores(docs, docs.filter("doc_id < 400").select("doc_id", "toxic", F.lit(1).alias("quality")), ["quality", "toxic"])
    right = scored.filter("doc_id >= 400").filter((F.col("toxicity.toxic") > 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.98 * 400


def test_rates_meet_the_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    scored = spark.createDataFrame(rows, "doc_id long, tokens long, domain_p array<double>")
    for least in (0.0, 1.0):
        rated = with_rates(scored, fit_rates(scored, [0.5, 0.5], least), least)
        sums = rated.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("domain_p")[i]) for i in (0, 1)], F.min("rate")).first()
        assert abs(sums[0] / (sums[0] + sums[1]) - 0.5) < 0.01 and sums[2] >= least
    docs = spark.createDataFrame([(i, f"{'good' if i % 5 else 'poor'} text") for i in range(100)] + [(100, None)], DOCS)
    labels = docs.dropna().select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("good"), (F.col("doc_id") % 5 == 0).cast("int").alias("poor"))
    assert mixed(docs, labels, {"good": 0.5, "poor": 0.5}).select("doc_id").distinct().count() == 101


def test_template_needs_two_articles_not_many_pages(spark):
    body = lambda i: " ".join(words(random.Random(i), 30))
    page = lambda title, text, date: f"<article><h1>{title}</h1><div>Join our club</div><section>{text}</section><b>{date}</b></article>"
    pages = [(i, "http://two.example/x", page(f"Title {i}", body(i), f"day {i}")) for i in range(2)]
    pages += [(i, "http://copies.example/x", page("One title", body(5), f"day {i}")) for i in range(10, 25)]
    found = {r.page_id: r.text for r in extracted_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[0] == f"Title 0 {body(0)} day 0" and found[1] == f"Title 1 {body(1)} day 1"
    assert all(found[i] == f"One title Join our club {body(5)} day {i}" for i in range(10, 25))


def test_article_without_its_surroundings(spark):
    page = ("<title>t</title><header>Site</header><nav>menu</nav><div class='cookie-notice'>We</div><article><h1>My  title</h1><p>One &amp; <b>t</b>wo"
            "<p>Three<br>four<aside>side</aside><form>go</form><section id=comments><p>nice</section><script>x</script></article><footer>f</footer>")
    assert main_text(page) == "My title One & two Three four"
    for page in ("<body class='no-sidebar'><p>Text</p>", "<main class='search-results'><p>Text</p></main>", "<article class='social-policy'>Text</article>",
                 "<form id='form1'><nav>menu</nav><main>Text</main></form>", "<body><form id='form1'><nav>menu</nav><div>Text</div></form></body>"):
        assert main_text(page) == "Text"
    pages = [(i, "http://a.example/x", f"<article><h1>Title {i}</h1><p>Join our club</p><div>Body {i * 7}</div></article>") for i in range(30)]
    pages += [(40, None, None), (41, "", "")]
    found = {r.page_id: r.text for r in extracted_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3].startswith("Title 3") and found[3].endswith("Body 21") and found[40] == found[41] == ""
