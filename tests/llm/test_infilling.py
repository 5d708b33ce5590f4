"""Fill-in-the-middle texts against a plain version on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from failcast.llm import infilling
from failcast.llm.infilling import SeekableText, fill_in_middle, read_texts, rearrange, restore, store_texts


def made_up_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choice("abc <>PSM\né中😀") for _ in range(rng.randint(1, 300))) for _ in range(150)]
    return [*texts, "", None, "a", "x<P>y", "<M>", "<" * 50, "S>" * 40, "é" * 200_000, "same", "same"]


def plainly(doc, text):
    text = text or ""
    draw = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if h4 % 100 < 20:
        return n, "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [7, 1 << 16])
def test_parts_are_found_and_put_back(frame, monkeypatch):
    monkeypatch.setattr(infilling, "FRAME", frame)
    for i, text in enumerate(made_up_texts()[:157]):
        text = (text or "").replace("<P>", "").replace("<S>", "").replace("<M>", "").replace("<P>", "")
        stored = SeekableText.write([text.encode()])
        assert len(stored) == len(text)
        assert b"".join(stored.read(i % 5, len(text) // 2)).decode() == text[i % 5 : len(text) // 2]
        for form in ("psm", "spm"):
            output = rearrange(stored, form, len(text) // 3, len(text) // 2)
            assert b"".join(restore(output, form)).decode() == text


def test_results_equal_the_plain_version(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "kept", "gone") for i, t in rows], "doc_id long, text string, lang string, form string").repartition(3)
    got = {r.doc_id: r for r in read_texts(fill_in_middle(store_texts(docs))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in rows:
        n, form, prefix, middle, output = plainly(doc, text)
        r = got[doc]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.lang) == (n, form, prefix, middle, output, "kept")
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(text or ""))
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(store_texts(docs.limit(0))).count() == 0
    assert fill_in_middle(store_texts(docs.withColumn("doc_id", F.lit(None).cast("long")))).count() == len(rows)
