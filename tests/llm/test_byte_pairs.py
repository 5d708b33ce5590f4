"""Byte-pair encoding against the tokenizers library, which encodes by merging."""

import os
import random

import pytest
from tokenizers import Tokenizer

from failcast.llm.byte_pairs import Vocabulary, decode_ids, encode_texts, load

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def known():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, encoding="utf-8") as file:
        return load(file.read())


def same(own, known, texts):
    for text, ids, expected in zip(texts, own.encode(texts), known.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids.tolist() == expected.ids, text[:100]
        assert own.decode(ids) == known.decode(expected.ids, skip_special_tokens=False) == text


def test_odd_texts(own, known):
    same(own, known, ["", " ", "  a  b", "a<|endoftext|> b<|endoftext|><|endoftext|>", "x" * 5000, "ab" * 3000, "aaaa aaa aa", "\n\n a\t b  \n",
                      "don't we're 's it 's", "a\x1c b", " \xa0 c", "end \n", "acgt" * 2000])


def test_every_character(own, known):
    same(own, known, [f"a{chr(c)}1{chr(c)} b {chr(c)} {chr(c)}" for c in [*range(0xD800), *range(0xE000, 0x20000)]])


def test_random_texts(own, known):
    rng = random.Random(3)  # made-up letters, so that most words are no words
    same(own, known, ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzäöüé  \n'.1") for _ in range(rng.randint(1, 400))) for _ in range(3000)])


def test_forgetting_changes_nothing(known, monkeypatch):
    monkeypatch.setattr("failcast.llm.byte_pairs.REMEMBERED", 5)
    monkeypatch.setattr("failcast.llm.byte_pairs.SLICE", 40)
    with open(PATH, encoding="utf-8") as file:
        same(Vocabulary(file.read()), known, ["one two three four five six seven " * 9, "eight<|endoftext|>nine", "", "ten"] * 3)


def test_unsupported_vocabularies_are_refused():
    with open(PATH, encoding="utf-8") as file, pytest.raises(ValueError, match="only byte-level"):
        Vocabulary(file.read().replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))


def test_tables(spark, known):
    rows = [(1, "some text", "x"), (1, "some text", "x"), (2, None, None), (None, "", "y")]
    coded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"))
    assert coded.columns == ["doc_id", "text", "ids"]
    assert sorted(str(r.ids) for r in coded.collect()) == sorted(["[]", "[]", *[str(known.encode("some text").ids)] * 2])
    assert sorted(r.text for r in decode_ids(coded).collect()) == ["", "", "some text", "some text"]
    assert encode_texts(coded.limit(0)).count() == 0
