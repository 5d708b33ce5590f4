"""Byte-pair encoding by guess and check.

Merging byte pairs one by one is slow.  Most words come out as if the longest known token were taken
again and again, so that is the guess.  A guess is right exactly if merging would leave each border
between two of its tokens alone, and for a pair of tokens that is decided by their own merges:
all pairs are tested at once with numpy.  Only words with a pair that fails are merged step by step.
Every piece of text is encoded once per task and then remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from failcast.llm.text import add_columns

#: Places where byte-level vocabularies always cut: before a single blank between two other characters.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: A blank beside other white space, or white space that is rare, where that need not hold.
WIDE = ["  ", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
#: How byte-level vocabularies split text.  Below U+0558 all Unicode versions in use agree on letters and digits.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces that WORDS splits alike on their own and behind others: a blank and then no other space at either end.
USUAL = re.compile(r" [!-~\xa1-\u0557](?:[!-~\xa1-\u0557\n]*[!-~\xa1-\u0557])?")
#: Characters of a text split at a time, and pieces and words that a task remembers.
SLICE, REMEMBERED = 1 << 20, 500_000
NEVER = 1 << 40


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(spec: dict) -> list[bytes]:
    """What each id stands for."""
    characters = str.maketrans({c: chr(b) for c, b in byte_characters().items()})
    ids, added = spec["model"]["vocab"], spec["added_tokens"]
    tokens = [b""] * (max(*ids.values(), *(t["id"] for t in added), 0) + 1)
    for token, i in ids.items():
        tokens[i] = token.translate(characters).encode("latin-1")
    for token in added:
        tokens[token["id"]] = token["content"].encode()
    return tokens


def join_tokens(tokens: list[bytes], ids: np.ndarray) -> str:
    """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join([tokens[i] for i in ids.tolist()]).decode(errors="replace")


class Vocabulary:
    """Encodes and decodes with the byte-level BPE vocabulary of a tokenizers JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = not any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip"))
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError("only byte-level BPE without normalisation or added blanks is supported")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=splitter.get("use_regex", True))
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None

        ids = model["vocab"]
        self.tokens = token_bytes(spec)
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte_characters().items(), key=lambda x: x[1])], np.int64)

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, made = (np.array([ids[x] for x in column], np.int64) for column in
                             (*zip(*merges, strict=True), ["".join(m) for m in merges])) if merges else (np.zeros(0, np.int64),) * 3
        rank = np.arange(len(made))
        order = np.argsort(left << 32 | right)
        self.pair_keys, self.pair_ranks, self.made = np.append((left << 32 | right)[order], -1), np.append(rank[order], NEVER), made
        self.rank, self.left, self.right = (np.full(len(self.tokens), -1) for _ in range(3))
        self.rank[made], self.left[made], self.right[made] = rank, left, right
        if (np.maximum(self.rank[left], self.rank[right]) >= rank).any():
            raise ValueError("a merge uses a token that a later merge makes")
        # A token can be guessed only if merging its own bytes gives it.
        whole = self.leaves_border(left, right, rank) & (np.bincount(made, minlength=len(self.tokens))[made] == 1)
        sound = [bool(x) for x in self.rank < 0]
        for x, a, b, ok in zip(made.tolist(), left.tolist(), right.tolist(), whole.tolist(), strict=True):
            sound[x] = ok and sound[a] and sound[b]
        self._grow_tree([*self.byte_ids.tolist(), *(x for x in made.tolist() if sound[x])])
        self.known: dict[str | int, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def _grow_tree(self, guessable: list[int]) -> None:
        """Prefix tree of the tokens: node * 256 + next byte leads to a node, which may end a token."""
        edges, ends = {}, {0: -1}
        for token in guessable:
            node = 0
            for byte in self.tokens[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
                ends.setdefault(node, -1)
            ends[node] = token
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.ends = np.array([ends[n] for n in range(len(ends))], np.int64)
        self.second = np.array([edges.get(edges[a] << 8 | b, 0) for a in range(256) for b in range(256)], np.int64)

    def leaves_border(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merges of a rank below `before` never join the end of token a with the start of token b.

        Going back through the merges that made both tokens gives every pair of parts that ever met at the border.
        Such a pair would have been joined if its merge comes before those that used the parts up;
        of equal merges the one further left comes first.
        """
        fine, rows = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = (np.broadcast_to(before, len(a)) for _ in range(2))
        while len(rows):
            key = a << 32 | b
            place = np.searchsorted(self.pair_keys[:-1], key)
            rank = np.where(self.pair_keys[place] == key, self.pair_ranks[place], NEVER)
            joined = (rank < until_a) & (rank <= until_b)
            fine[rows[joined]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~joined & (np.maximum(made_a, made_b) >= 0)
            back_a = made_a > made_b
            a, b, until_a, until_b = (x[go] for x in (np.where(back_a, self.right[a], a), np.where(back_a, b, self.left[b]),
                                                      np.where(back_a, made_a, until_a), np.where(back_a, until_b, made_b)))
            rows = rows[go]
        return fine

    def guess(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest tokens from the left of each word, with their places; stops holds the end of the word of each byte."""
        token, size = self.byte_ids[data], np.ones(len(data), np.int64)
        rows = np.flatnonzero(np.arange(2, len(data) + 2) <= stops)
        node, depth = self.second[data[rows].astype(np.int64) << 8 | data[rows + 1]], 2
        rows, node = rows[node > 0], node[node > 0]
        while len(rows):
            found = self.ends[node] >= 0
            token[rows[found]], size[rows[found]] = self.ends[node[found]], depth
            more = rows + depth < stops[rows]
            rows, node = rows[more], node[more]
            key = node << 8 | data[rows + depth]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[place] == key
            rows, node, depth = rows[hit], self.targets[place[hit]], depth + 1
        steps, places, place = size.tolist(), [], 0
        while place < len(steps):
            places.append(place)
            place += steps[place]
        starts = np.array(places, np.int64)
        return token[starts], starts

    def _ranks(self, tokens: np.ndarray, word: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Which merge joins the tokens at these rows with the next ones."""
        after = np.minimum(rows + 1, len(tokens) - 1)
        key = tokens[rows] << 32 | tokens[after]
        place = np.searchsorted(self.pair_keys[:-1], key)
        return np.where((self.pair_keys[place] == key) & (word[rows] == word[after]) & (after > rows), self.pair_ranks[place], NEVER)

    def merge(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact ids of words, given as the ids of their bytes and the number of the word that each belongs to.

        Every round does the first merge that is left in each word, from left to right wherever it fits.
        """
        done, rank = [], self._ranks(tokens, word, np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            going = lowest < NEVER
            done.append((tokens[~going], word[~going]))
            tokens, word, rank, lowest = (x[going] for x in (tokens, word, rank, lowest))
            here, join = np.arange(len(tokens)), rank == lowest
            first = np.maximum.accumulate(np.where(join & ~np.append(False, join[:-1])[: len(join)], here, 0))
            join &= (here - first) % 2 == 0
            tokens[join] = self.made[rank[join]]
            kept = ~np.append(False, join[:-1])[: len(join)]
            tokens, word, rank, join = (x[kept] for x in (tokens, word, rank, join))
            changed = np.flatnonzero(join | np.append(join[1:], False)[: len(join)])
            rank[changed] = self._ranks(tokens, word, changed)
        tokens, word = (np.concatenate(x) for x in zip(*done, strict=True))
        return tokens, word

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word starts, with one more entry for the end."""
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
        ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
        tokens, starts = self.guess(data, ends[owner])
        word = owner[starts]
        inside = word[1:] == word[:-1]
        pairs, which = np.unique(tokens[:-1][inside] << 32 | tokens[1:][inside], return_inverse=True)
        wrong = np.zeros(len(words), bool)
        wrong[word[1:][inside][~self.leaves_border(pairs >> 32, pairs & 0xFFFFFFFF)[which]]] = True
        if wrong.any():
            again, right = wrong[owner], ~wrong[word]
            merged, merged_word = self.merge(self.byte_ids[data[again]], owner[again])
            word = np.concatenate([word[right], merged_word])
            order = np.argsort(word, kind="stable")
            tokens, word = np.concatenate([tokens[right], merged])[order], word[order]
        return tokens.astype("<i4"), np.searchsorted(word, np.arange(len(words) + 1))

    def split(self, piece: str) -> list[str]:
        """Words as the vocabulary's own splitter finds them, for text where others may know other letters."""
        starts = [span[0] for _, span in self.splitter.pre_tokenize_str(piece)]
        return [piece[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text that are not known yet."""
        usual = [p for p in pieces if USUAL.fullmatch(p)]
        words = WORDS.findall("".join(usual))
        starts = [i for i, word in enumerate(words) if word[0] == " "]
        for piece in set(pieces).difference(usual):
            usual.append(piece)
            starts.append(len(words))
            words += self.split(piece)
        new = sorted({word for word in words if word not in self.words})
        if new:
            ids, ends = self.encode_words([word.encode() for word in new])
            flat, ends = ids.tobytes(), (4 * ends).tolist()
            self.words.update(zip(new, [flat[a:b] for a, b in zip(ends, ends[1:])], strict=True))
        ids = [self.words[word] for word in words]
        self.known.update(zip(usual, [b"".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)], strict=True))

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if any(x in text for x in WIDE):
            return CUT.split(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def _slices(self, text: str) -> Iterator[list[str] | int]:
        """Pieces of text to encode on their own, a slice at a time, and ids of added tokens."""
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                yield self.added[part]
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + SLICE) if len(part) > start + SLICE else None
                stop = cut.start() if cut else len(part)
                yield self._pieces(part[start:stop])
                start = stop

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null texts have none."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def finish() -> None:
            new = {p for _, pieces in waiting for p in pieces if p not in self.known}
            if new:
                self.learn(list(new))
            for row, pieces in waiting:
                out[row].append(b"".join([self.known[p] for p in pieces]))
            if len(self.known) + len(self.words) > REMEMBERED:
                self.known, self.words = {"": b""}, {}

        for row, text in enumerate(texts):
            for found in self._slices(text or ""):
                waiting.append((row, found if isinstance(found, list) else [found]))
                if not isinstance(found, list):
                    self.known[found] = np.array([found], "<i4").tobytes()
                held += len(waiting[-1][1])
                if held > SLICE // 4:
                    finish()
                    waiting, held = [], 0
        finish()
        return [np.frombuffer(b"".join(parts), "<i4") for parts in out]

    def decode(self, ids: np.ndarray) -> str:
        return join_tokens(self.tokens, ids)


@lru_cache(1)
def load(source: str) -> Vocabulary:
    return Vocabulary(source)


@lru_cache(1)
def load_tokens(source: str) -> list[bytes]:
    return token_bytes(json.loads(source))


def _source(vocabulary: str | None) -> str:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of `text`; null and empty texts have none.

    vocabulary is a tokenizers JSON file of a byte-level BPE model, by default byte_bpe_50k.json in
    $TOKENIZER_DIR.  Added tokens that a text holds get their own id.  A column `ids` is replaced.
    """
    source = _source(vocabulary)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = load(source).encode(batch.column("text").to_pylist())
        ends = np.cumsum([0, *(len(x) for x in ids)])
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, "<i4"), *ids])))}

    return add_columns(docs, encode, ids=T.ArrayType(T.IntegerType()))


def decode_ids(frame: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `text`, read back from `ids`; null ids give an empty text.  A column `text` is replaced."""
    source = _source(vocabulary)

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokens, ids = load_tokens(source), batch.column("ids")
        return {"text": pa.array([join_tokens(tokens, x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())}

    return add_columns(frame, decode, text=T.StringType())


def token_digest(spark, folder: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its comma-joined ids and of the text decoded from them."""
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    return decode_ids(coded).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                                    F.sha2("text", 256).alias("decoded_sha256"))
