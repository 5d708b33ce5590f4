"""Pack tokenised documents into sequences of a fixed length, wasting as little as possible.

Only the lengths matter for packing, and there are at most as many lengths as a
sequence has tokens.  Spark counts the pieces of each length; from these counts
the minimum bin slack method fills one sequence after the other: the longest
piece left, and with it the combination of lengths that fills the rest best, found by
subset-sum dynamic programming on a bitset.  A combination is used again as long as
its lengths last, so the plan is short for any number of documents.  Then each
piece finds its sequence from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.storage import saved
from failcast.llm.text import add_columns

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 400_000
PIECES_PER_GROUP = 10_000


class WordEncoder(dict):
    """Token ids as little-endian 32-bit integers; remembers the ids of words.

    The split pattern always cuts before a blank that stands between two other
    characters, so such words can be encoded one by one.  Texts with other white space
    next to a blank are encoded whole, as are those that hold one of the added tokens.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        super().__init__()
        self.added = list(added)
        pairs = (line.split() for line in ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=added,
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("a blank beside white space")
        out = self[word] = self.ids(" " + word)
        return out

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        head, *words = text.split(" ")
        if words and (not head or head[-1].isspace()) or any(token in text for token in self.added):
            return self.ids(text)
        try:
            return self.ids(head) + b"".join([self[word] for word in words])
        except ValueError:
            return self.ids(text)


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0, with_ids: bool = False,
                     added: dict[str, int] | None = None) -> DataFrame:
    """Cut each document's ids, with end_id after them, into pieces of at most `capacity`.

    Documents that fit stay whole.  Of longer ones the first piece takes what is over and the
    others are full.  with_ids also returns the ids.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(ranks, added or {}), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = stop - (capacity if piece else first)
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(own), np.frombuffer(own, "<i4") if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(columns[i], kinds[i]) for i in range(len(names))], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take, so that as little of the room as possible stays free."""
    reach, steps, limit = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & limit
            left, times = left - times, 2 * times
    total, taken = reach.bit_length() - 1, dict[int, int]()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, and how many sequences to fill with each, for `counts` pieces of each length."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((chosen, times))
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, with_ids: bool = False,
                   added: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Null and empty texts are one end id.  Repeated rows and null ids are packed like any
    other row.  ranks_file defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR, with the added tokens of the
    .json file beside it; `added` gives those of another vocabulary with their ids.  Sequences hold
    no gaps; with_ids adds the ids, so that grouping by sequence_id gives the sequences.
    """
    if ranks_file is None:
        ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(ranks_file.replace(".tiktoken", ".json"), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    pieces = saved(tokenised_pieces(docs, ranks_file, capacity, with_ids=with_ids, added=added))
    groups = F.lit(pieces.count() // PIECES_PER_GROUP + 1)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1 + F.col("before")
    numbered = pieces.join(parts, ["length", "part"]).withColumn("number", number)

    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, sequence, plan = dict.fromkeys(counts, 0), 0, []
    for chosen, times in plan_sequences(counts, capacity):
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], k, sequence, offset))
            used[length] += k * times
            offset += k * length
        sequence += times
    table = np.array(sorted(plan), np.int64).reshape(-1, 5).T

    def place(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        row = np.searchsorted(table[0] << 48 | table[1], length << 48 | number, "right") - 1
        _, first, k, sequence, offset = table[:, row]
        return {"sequence_id": pa.array(sequence + (number - first) // k), "offset": pa.array(offset + (number - first) % k * length)}

    return add_columns(numbered, place, sequence_id=T.LongType(), offset=T.LongType()).drop("part", "before", "number").select(
        *pieces.columns[:-1], "sequence_id", "offset")


def packed_pieces(spark, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
