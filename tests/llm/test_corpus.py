"""Each corpus operator against a plain version of its rule, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from skillpulse.llm import bpe, fingerprints, html_text, language, neighbours, packing, quality, repeats, sharding, shingles

# invented texts: empty, null, short, odd white space, repeated, near copies, non-Latin, long words
LINE = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew strong black coffee."
TEXTS = [
    None, "", " ", "one", "it's we'll don't 's ''s  two\n\n three", LINE, LINE, LINE + " And a tail.", "x" + LINE * 3,
    "ÀÉ größe 中文字 🙂🙂 ٣٤  　 end ", "a" * 3000, "\n".join(f"{i} {LINE[i:]}" for i in range(20)), "<|endoftext|> is text",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, none, library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for row in bpe.encode_texts(docs, path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert list(row["ids"]) == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert bpe.digest_tokens(none, path).count() == 0


def _thue_morse(letters: int, swap: bool) -> str:
    return "".join("ab"[(i.bit_count() + swap) % 2] for i in range(letters))


def test_long_words_of_two_letters_stay_apart(spark, library):
    # polynomials modulo a power of two can't tell these words from each other
    texts = [_thue_morse(n, swap) for n in (1024, 4096) for swap in (False, True)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = os.environ["TOKENIZER_DIR"]
    assert [list(r["ids"]) for r in bpe.encode_texts(rows, f"{folder}/byte_bpe_50k.tiktoken").collect()] == [library.encode_ordinary(t) for t in texts]
    pieces = packing.pack_documents(rows, f"{folder}/byte_bpe_50k.json", with_ids=True).orderBy("doc_id", "start").collect()
    assert [[x for r in pieces if r["doc_id"] == i for x in r["ids"]] for i in range(4)] == [[*library.encode_ordinary(t), 1] for t in texts]
    assert {r["component_id"] for r in shingles.near_duplicates(rows).collect()} == {0, 1, 2, 3}


def test_packing_keeps_every_token_once(docs, none, library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=256, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in pieces for x in r["ids"]]
        assert ids == [*library.encode_ordinary(text or ""), 1]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert packing.pack_documents(none, path).count() == 0


def test_shards_take_rows_only_into_a_new_one(spark, none):
    ids = spark.range(3000).selectExpr("id as doc_id", "if(id % 7 = 0, null, 'é') as text")
    rows = sharding.assign_shards(ids, sharding.topology(16), sharding.topology(17)).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert {r["size"] for r in rows} == {1, 3}
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 260
    assert sharding.assign_shards(none, sharding.topology(16), sharding.topology(17)).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(docs, none):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingles.near_duplicates(docs).collect()}
    sets = [_shingles(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert shingles.near_duplicates(none).count() == 0


def test_one_row_of_each_id_stays(spark):
    rows = [(1, LINE), (1, LINE), (2, LINE), (3, "another text that stands alone here"), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 1, 3]


def test_repeats_equal_a_search_for_every_string(docs, none):
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {b for k, s in enumerate(strings) if s in seen for b in range(k, k + 50)}
        seen |= set(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(none).count() == 0


def test_fingerprints_recover_what_differs(docs, none):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    parts = lambda t: set(re.split(r"\n|(?<=[.!?])\s", t))
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, got in ((edited, rows[i]["near_edited"]), (following, rows[i]["near_next"])):
            a, b = parts(text), parts(other)
            assert got == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)))
    assert rows[5]["fingerprint"] == rows[6]["fingerprint"] != rows[7]["fingerprint"]
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_vectors_link_as_all_pairs_do(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + 0.05 * random.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 0), (904, base[0].tolist(), None), (905, [], 1)]
    found = {r["vec_id"]: r for r in neighbours.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = (v @ v.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    assert [found[i]["n_links"] for i in range(300)] == (near.sum(1) - 1).tolist()
    assert all(found[i]["component_id"] == np.flatnonzero(near[i])[0] for i in range(300))
    assert all(found[i[0]]["n_links"] == 0 and found[i[0]]["kept"] for i in odd)


def test_fingerprints_of_long_texts_recover_all_that_differs(spark):
    from pyspark.sql import functions as F

    texts = ["\n".join(f"{name} {i}" for i in range(n)) for name, n in (("a", 300), ("b", 280), ("c", 7))]
    texts.append(texts[0].replace("a 7\n", "new\n"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(rows).collect()}
    own = {r["doc_id"]: set(r["d"]) for r in rows.select("doc_id", fingerprints.digests(F.col("text")).alias("d")).collect()}
    for i in range(4):
        different = found[i]["differing_next"]
        assert len(different) == len(set(different)) and set(different) == own[i] ^ own[(i - 1) % 4]
        assert len(found[i]["fingerprint"].split("/")) - 1 >= len(own[i]) / fingerprints.PART_DIGESTS


def test_groups_of_copies_keep_their_links_to_each_other(spark):
    random = np.random.default_rng(6)
    rows = []
    for blur in (0.0, 0.002):  # equal vectors, and nearly equal ones
        a, side = np.linalg.qr(random.standard_normal((32, 2)))[0].T
        for center in (a, 0.95 * a + np.sqrt(1 - 0.95**2) * side):
            rows += [(len(rows) + i, (center + blur * random.standard_normal(32)).tolist(), 1) for i in range(100)]
    found = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["n_links"] for r in found} == {199}
    assert {r["vec_id"] for r in found if r["kept"]} == {0, 200}


def test_recall_counts_each_vector_alike(spark):
    random = np.random.default_rng(7)
    pairs = np.repeat(random.standard_normal((40, 32)), 2, axis=0) + 0.01 * random.standard_normal((80, 32))
    crowd = random.standard_normal(32) + 0.01 * random.standard_normal((200, 32))
    v = np.concatenate([pairs, crowd])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    points = spark.createDataFrame([(i, 1, 0, x.tobytes()) for i, x in enumerate(v)], "id long, copies long, space long, exact binary")
    # the crowd's links are all known, the pairs' are not
    counts = spark.createDataFrame([(i, 199) for i in range(80, 280)], "id long, n long")
    assert neighbours._recall(points, counts, 0.93) == pytest.approx(200 / 280)
    assert neighbours._recall(points.where("id < 80 and id % 2 = 0"), counts, 0.93) is None


def test_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_ROUNDS", 3)
    monkeypatch.setattr(neighbours, "_recall", lambda *_: 0.5)
    rows = spark.createDataFrame([(i, [1.0, i / 100], 1) for i in range(4)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="0.5 of its links"):
        neighbours.near_vectors(rows)


def test_page_text_leaves_boilerplate_out():
    page = ("<head><title>t</title></head><body class='has-sidebar'><nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One <b>two</b>"
            "<br>three<p>Four&nbsp;five<div id='comments'><p>A long comment that some reader left here</div></article><script>var a='<p>no'</script><footer>f")
    assert html_text.main_text(page) == "A & b\nOne two three\nFour five"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>only</nav>") == ""


LONG = "Several plain words follow each other here and make up a paragraph of running text that no link interrupts."
LINKS = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(4))


@pytest.mark.parametrize("page,text", [
    # without an article, the title and short lines stay
    (f"<ul>{LINKS}</ul><h1>A day out</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><p>The end.</p>", f"A day out\n{LONG}\nYes.\n{LONG}\nThe end."),
    # a short teaser is not the page's article
    (f"<article>See more</article><div><p>{LONG}</p><p>{LONG}</p></div>", f"See more\n{LONG}\n{LONG}"),
    # names count whole
    (f"<article><p class=share-price>{LONG}</p><p id=notice-period>Six weeks</p><div class='search results'>{LONG}</div><div class='x share'>Tell a friend</div></article>",
     f"{LONG}\nSix weeks\n{LONG}"),
    # links among links are a menu, in an article too; one link in the text is not
    (f"<article><p>{LONG}</p><p><a href=x>Read this</a></p><p>{LONG}</p><div>{LONG}</div><p>{LONG} </p><nav>{LINKS}</nav></article>", f"{LONG}\nRead this\n{LONG}\n{LONG}\n{LONG}"),
    (f"<div>{LINKS}</div><p>{LONG}</p><div>{LINKS}</div>", LONG),
    ("", ""), ("<p>", ""), ("plain text, no markup", "plain text, no markup"),
])
def test_blocks_of_pages(page, text):
    assert html_text.main_text(page) == text


def test_block_tree_decides_by_words_and_links():
    def splits(node):
        return [] if node.feature < 0 else [node.feature, *splits(node.below), *splits(node.above)]

    used = set(splits(html_text.block_tree()))
    assert 2 in used and used & {4, 6} and used & {1, 3, 5}  # link density of the block and a neighbour, word counts


def test_classifiers_on_held_out_documents(spark, data_dir):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, ~held)).where(held).join(labels, "doc_id")
    right = F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))
    assert scored.agg(right).first()[0] > 0.95
    named = language.identify_languages(docs, language.fit_languages(docs, ~held)).where(held & F.col("lang").isNotNull())
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_results_replace_columns_of_their_name(spark):
    rows = spark.createDataFrame([(1, "<p>Some text", "clash", "clash", "clash")], "doc_id long, text string, score string, n_bytes string, lang_pred string")
    assert quality.score_quality(rows, np.zeros(quality.DIMENSIONS, np.float32)).columns.count("score") == 1
    assert language.identify_languages(rows, None).select("score", "lang_pred").first()[1] == "und"
    assert repeats.remove_repeats(rows).first()["n_bytes"] == 12
    assert html_text.extract_text(rows.withColumnRenamed("text", "html").withColumn("text", rows["score"])).first()["text"] == "Some text"


def test_classifiers_on_odd_rows(docs, none):
    assert language.fit_languages(none.selectExpr("*", "'' lang"), none["doc_id"] >= 0) is None
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, None, out=("lang_pred", "cosine", "accepted")).collect()}
    assert [rows[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3
    scores = quality.score_quality(docs, np.zeros(quality.DIMENSIONS, np.float32), out="q").collect()
    assert {r["q"] for r in scores} == {0.5}


def test_far_off_keys_leave_the_others_in_small_groups(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(fingerprints, "GROUP_ROWS", 8)
    keys = [*range(0, 9000, 3), -10 ** 12, 10 ** 12, 10 ** 15]
    rows = spark.createDataFrame([(k, f"text {k}") for k in keys] + [(None, "x")], "doc_id long, text string")
    groups = rows.where("doc_id is not null").groupBy(fingerprints.key_groups(rows, "doc_id").alias("g")).agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("g").collect()
    assert max(g["n"] for g in groups) <= 32 and len(groups) < 600
    assert all(a["high"] < b["low"] for a, b in zip(groups, groups[1:]))
    order = sorted(keys)
    found = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_text(rows, "doc_id", "text").collect()}
    assert found == {None: None} | {k: f"text {order[i - 1]}" for i, k in enumerate(order)}
