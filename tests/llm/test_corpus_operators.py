"""Corpus operators against plain-Python versions on small made-up rows, odd ones included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from failcast.llm import code_search, fingerprints, line_dedup, mixing, near_dedup, packing, passage_dedup, quality, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, spans string"


def made_up_rows():
    """Random words with exact copies, near copies, a shared passage, null, empty, blank and very long texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(3000)]
    text = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) for _ in range(n))
    base, passage = text(12), text(4)
    texts = [text(rng.randint(1, 8)) for _ in range(40)] + [base, base, base + " end", base.replace("\n", "  "), None, "", " \t\n", "one", "one", "ONE", text(3000)]
    texts += [text(2) + "\n" + passage + "\n" + text(2) for _ in range(5)] + ["same same " * 60]
    return [(3 * i, t, "en", [None, "a", "b", "ü"][i % 4], None, 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_lines_that_others_hold_go(docs, empty):
    low = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s.strip(" \t\n\x0b\x0c\r"))
    rows, holders = made_up_rows(), {}
    for doc, text, *_ in rows:
        for key in {low(x) for x in (text or "").split("\n")}:
            holders.setdefault(key, []).append(doc)
    got = by_id(line_dedup.drop_repeated_lines(docs))
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(low(x)) < 10 or holders[low(x)][0] == doc]
        assert (got[doc]["text"], got[doc]["n_lines"], got[doc]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    assert sorted(line_dedup.PerfectHash(keys)(keys)) == list(range(len(keys)))


def test_repeated_passages_go_everywhere(docs, empty):
    rows, count = made_up_rows(), Counter()
    words = {doc: WORD.findall(text or "") for doc, text, *_ in rows}
    for own in words.values():
        count.update(tuple(own[i : i + 35]) for i in range(len(own) - 34))
    got = by_id(passage_dedup.drop_repeated_passages(docs))
    for doc, own in words.items():
        gone = {j for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[doc]["text"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(own), len(gone))
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("percent", "size"), [(85, 3), (80, 5)])
def test_near_copies_form_groups(docs, percent, size):
    sets = {}
    for doc, text, *_ in made_up_rows():
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    got = by_id(near_dedup.near_duplicates(docs, percent, size))
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_packing_keeps_every_token_and_leaves_no_gap(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, capacity=256).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in got}
    for doc, text, *_ in made_up_rows():
        ids, at, piece = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0, 0
        while at < len(ids):
            row = pieces.pop((doc, piece))
            part = np.array(ids[at : at + row["length"]], "<u4")
            assert row["start"] == at and row["ids_crc32"] == zlib.crc32(part.tobytes())
            at, piece = at + row["length"], piece + 1
    assert not pieces
    filled = Counter()
    for row in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packing.pack_documents(empty).count() == 0


def test_mix_comes_near_its_targets(docs, empty):
    out = mixing.mix_sources(docs, F.array("source"), mixing.by_position)
    rows = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.max("size").alias("longest")).collect()
    assert sum(r["target"] for r in rows) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(r["taken"] - r["target"]) <= r["longest"] / 2 for r in rows)  # whole documents only
    assert out.where("copies > 3").count() == 0
    assert mixing.mix_sources(empty, F.array("source"), mixing.by_position).count() == 0


def test_overlapping_sources_share_their_documents():
    taken = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 150.0, "b": 50.0}, 3)
    assert taken == {("a",): 100.0, ("a", "b"): 100.0}


def test_fingerprints_of_edits(docs):
    frame = fingerprints.with_next(fingerprints.add_fingerprint(docs.select("doc_id", "text"), "text", "own"), ["own"])
    got = by_id(frame.withColumn("near", fingerprints.likeness("own", "next_own")).withColumn("shown", fingerprints.as_text("own")))
    rows = made_up_rows()
    for (doc, text, *_), (after, other, *_) in zip(rows, [*rows[1:], rows[0]], strict=True):
        assert got[doc]["next_own"] == got[after]["own"]
        assert bool(got[doc]["own"]) == bool(WORD.findall(text or ""))
        if text == other:
            assert got[doc]["near"] == 1 and got[doc]["shown"] == got[after]["shown"]


def test_url_rules_and_model(spark):
    urls = ["http://A.net/x", "https://x.Example.net/en/1?q", "ftp://b.org/fr", "http://b.org/fr/", None, "nothing", "http://mynet.com/net/", "http://c.org#/fr/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, url_filter.RULES, "allow").collect()]
    assert got[:4] == [("a.net", "/x", "net/", "block"), ("x.example.net", "/en/1", "example.net/en/", "allow"), ("b.org", "/fr", None, "allow"), ("b.org", "/fr/", "org/fr/", "allow")]
    assert got[4:] == [("", "", None, "allow"), ("", "", None, "allow"), ("mynet.com", "/net/", None, "allow"), ("c.org", "", None, "allow")]
    labelled = spark.createDataFrame([(f"casino{i}.com", "/", "block") for i in range(30)] + [(f"school{i}.com", "/", "allow") for i in range(30)], "host string, path string, verdict string")
    new = spark.createDataFrame([("http://casino77.com/",), ("http://school77.com/",)], "url string")
    assert [r["verdict"] for r in url_filter.judge_urls(new, {}, url_filter.train_url_model(labelled)).collect()] == ["block", "allow"]


def test_added_tokens_get_their_own_id(spark):
    texts = ["one<|endoftext|>two three", " <|endoftext|>", "plain text", "a <|endoftext|> b\n c"]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_ids=True))
    for doc, text in enumerate(texts):
        assert got[doc]["ids"] == [*known.encode(text, add_special_tokens=False).ids, 0]


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(3)
    codes = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 150)] + [7] * 30 + [None]
    codes += [codes[20] ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 62, (60, 3))]  # many ties
    table = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    got = code_search.nearest_codes(table, table.where("id % 20 = 0"), k=5).collect()
    for query in range(0, 180, 20):
        want = sorted((((codes[query] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in enumerate(codes) if c is not None and i != query)[:5]
        assert sorted((r["distance"], r["neighbour"]) for r in got if r["id"] == query) == want


@pytest.mark.parametrize(("job", "label"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_scores_tell_held_out_texts_apart(spark, data_dir, job, label):
    folder = os.path.join(data_dir, "sf0.1")
    rows = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    rank, good = rows["score"].rank(), rows[label] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > {"quality": 0.97, "toxic": 0.8}[label] and rows["score"].between(0, 1).all()


def test_scores_of_odd_texts(spark, docs):
    labelled = docs.select("text", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert quality.score_quality(docs, quality.train_quality(labelled)).where("quality between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled)).where("toxicity < 0.5").count() == docs.count()


def test_rare_toxic_words_are_found_and_copied_passages_are_not():
    """Made-up words; one stands in 1.5% of the toxic texts, as that of a rare language would."""
    rng = random.Random(4)
    text = lambda *more: " ".join([f"word{rng.randrange(900)}" for _ in range(20)] + list(more)).encode()
    toxic = [text("schurkisch", f"word{i}") for i in range(9)] + [text("word1 one copied passage word2") for _ in range(40)] + [text() for _ in range(551)]
    assert toxicity.distinctive_words(toxic, [text() for _ in range(3000)]) == [b"schurkisch"]


def test_toxicity_verdicts_do_not_depend_on_the_number_of_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 1900)
    rng = random.Random(3)

    def text(toxic):
        """Made-up words; of the two that toxic texts like, one also stands in 6% of the others, which are 19 times as many."""
        words = [f"word{rng.randrange(500)}" for _ in range(14)]
        words[3] = "grumbler" if rng.random() < (0.42 if toxic else 0.06) else words[3]
        words[9] = "blarghish" if toxic and rng.random() < 0.5 else words[9]
        return " ".join(words)

    asked = spark.createDataFrame([(w, f"word1 word2 word3 {w} word4 word5") for w in ("word6", "grumbler", "blarghish")], "word string, text string")
    for n in (2000, 20_000):
        labelled = spark.createDataFrame([(text(i % 20 == 0), int(i % 20 == 0)) for i in range(n)], "text string, toxic int")
        scores = {r["word"]: r["toxicity"] for r in toxicity.score_toxicity(asked, toxicity.train_toxicity(labelled)).collect()}
        assert scores["word6"] < 0.1 and scores["grumbler"] < 0.5 < scores["blarghish"], (n, scores)


def test_pipeline_keeps_columns_and_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_lines(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 0.5 * docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
