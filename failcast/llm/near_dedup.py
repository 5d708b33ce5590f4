"""Find groups of near copies: texts linked by the overlap of their word shingles.

Each distinct shingle set gets a signature of `places` minhash values of 16 bits.
Two sets of the wanted similarity differ in a limited number of places (all but
one pair in a million).  A multi-index Hamming join finds every pair within that
distance: the places are cut into chunks so that, by the pigeonhole principle, one
chunk has at most one error; leaving out each place of a chunk in turn gives keys that such
a pair must share.

No bucket of equal keys is expanded into all its pairs.  First every member is compared with
the bucket's lowest one; full shingle sets decide.  What is linked by then is one
component, and only pairs between components remain to be compared.

Beside the signature stands an odd sketch: one bit for each residue of the shingle hashes,
set if an odd number of shingles has it.  Two sets differ in at least as many shingles as
their sketches differ in bits, which rules out most pairs that are alike, but not enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.components import connected_components
from failcast.llm.membership import bitmap_of
from failcast.llm.storage import saved
from failcast.llm.text import LOWER, find_words, hash_shingles, hash_words, mix, text_slices

#: Members of a bucket that one task compares with each other; larger buckets are cut into blocks.
BLOCK = 2_000


class Signature:
    """The signature's layout for a similarity, given in percent."""

    def __init__(self, percent: int, places: int = 48, missed: float = 1e-6):
        self.percent, self.places, error = percent, places, 1 - percent / 100
        self.row = np.dtype([("places", "<u2", places), ("odd", "<u8", 16), ("size", "<i8")])
        chance = [comb(places, k) * error**k * (1 - error) ** (places - k) for k in range(places + 1)]
        self.distance = next(d for d in range(places + 1) if sum(chance[d + 1 :]) < missed)
        chunks = np.array_split(np.arange(places), self.distance // 2 + 1)
        self.masks = np.zeros((0, places), np.uint64)
        for chunk in chunks:
            for left_out in combinations(chunk, self.distance // len(chunks)):
                mask = np.zeros((1, places), np.uint64)
                mask[0, np.setdiff1d(chunk, left_out)] = 1
                self.masks = np.append(self.masks, mask, axis=0)
        self.factors = mix(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)

    def of(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row for each set of shingle hashes; none may be empty."""
        out = np.zeros(len(sets), self.row)
        out["size"] = [len(x) for x in sets]
        shingles, begin = np.concatenate(sets), np.cumsum(out["size"]) - out["size"]
        for place, factor in enumerate(self.factors):
            out["places"][:, place] = np.minimum.reduceat(shingles * factor, begin).astype(np.uint16)
        for row, own in zip(out, sets, strict=True):
            odd = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
            row["odd"] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
        return out

    def read(self, column: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(column), self.row)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """A row of bucket keys for each signature."""
        spread = mix(signatures["places"].astype(np.uint64) + self.factors)
        return mix(spread @ (self.masks * self.factors).T + np.arange(len(self.masks), dtype=np.uint64)).view(np.int64)

    def near(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether the signatures are within the distance and the odd sketches allow the similarity."""
        apart = np.bitwise_count(one["odd"] ^ two["odd"]).sum(axis=1, dtype=np.int64)
        return (((one["places"] != two["places"]).sum(axis=1) <= self.distance)
                & (apart * (100 + self.percent) <= (100 - self.percent) * (one["size"] + two["size"])))


def shingle_sets(column: pa.Array, size: int, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text, or of the wanted rows."""
    for row, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets)
        shingles, begin = hash_shingles(hash_words(data, starts, ends), first, size)
        for i in range(len(offsets) - 1):
            if wanted is None or wanted[row + i]:
                yield row + i, np.unique(shingles[begin[i] : begin[i + 1]])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets overlap by the percentage of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(c).to_pylist() for c in ("set_a", "set_b"))
            keep = []
            for x, y in zip(one, two, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").mapInArrow(compare, "b long, a long"))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Two texts are linked if their sets of `size`-word shingles (A to Z in lower case) share at
    least `percent` of their union; a shorter text is one shingle.  component_id is the lowest doc_id that
    links lead to, kept marks the row that has it.  Texts without words, null ones and rows without
    a doc_id are linked with nothing and kept.
    """
    layout = Signature(percent)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, x in shingle_sets(batch.column(1), size)]
            counts = np.array([len(x) for x in found])
            signs: list[bytes | None] = [None] * len(found)
            full = np.flatnonzero(counts)
            for part in np.array_split(full, int(counts.sum()) // 200_000 + 1):
                if len(part):
                    for i, s in zip(part, layout.of([found[i] for i in part]), strict=True):
                        signs[i] = s.tobytes()
            content = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(content, pa.binary()), pa.array(signs, pa.binary())],
                                             names=["doc_id", "n_shingles", "content", "signature"])

    signed = saved(texts.mapInArrow(sign, "doc_id long, n_shingles long, content binary, signature binary"))
    classes = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy("content")
                    .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")))

    def keyed(batches: Iterator[pa.RecordBatch], shared=None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = layout.keys(layout.read(batch.column(1).to_pylist()))
            row, at = np.nonzero(np.ones_like(keys, bool) if shared is None else shared.test(keys.ravel()).reshape(keys.shape))
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, at]), batch.column(0).take(pa.array(row))], names=["key", "id"])

    signatures = classes.select("id", "signature")
    buckets = saved(signatures.mapInArrow(keyed, "key long, id long").groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("n"))
                    .where("hub < last").drop("last"))
    shared = bitmap_of(buckets.select("key"), buckets.count())
    members = saved(signatures.mapInArrow(lambda batches: keyed(batches, shared), "key long, id long").join(buckets, "key"))

    nodes = members.select("id").distinct()
    wanted = bitmap_of(nodes, nodes.count())

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            for row, found in shingle_sets(batch.column(1), size, wanted.test(ids)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + 1], pa.array([found.tobytes()], pa.binary())], names=["id", "set"])

    sets = saved(texts.mapInArrow(full_sets, "id long, set binary").join(nodes, "id"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = layout.near(*(layout.read(batch.column(c).to_pylist()) for c in ("sign_a", "sign_b")))
            yield batch.select(["a", "b"]).filter(pa.array(near))

    stars = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    stars = (stars.join(signatures.toDF("a", "sign_a"), "a").join(signatures.toDF("b", "sign_b"), "b").select("a", "b", "sign_a", "sign_b")
             .mapInArrow(close, "a long, b long"))
    links = saved(confirmed(stars, sets, percent))
    parts = connected_components(links)

    placed = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # a bucket of two is its hub and one member, which have been compared
    mixed = (placed.where("n > 2").groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    blocks = (F.col("n") / BLOCK).cast("int")
    unsettled = saved(placed.join(mixed, "key").withColumn("block", F.pmod(F.xxhash64("id"), blocks + 1).cast("int"))
                      .withColumn("other", F.explode(F.sequence(F.lit(0), blocks)))
                      .select("key", "id", "component", "hub", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    task = F.pmod(F.xxhash64("key", "low", "high"), F.lit(unsettled.count() // (5 * BLOCK) + 1))

    def between(rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of different components within the distance, from the first bucket that they share."""
        rows = rows.sort_values(["key", "low", "high", "id"])
        signs = layout.read(rows["signature"])
        keys = layout.keys(signs)
        key, ids, component, hub, block, low, high = (rows[c].to_numpy() for c in ("key", "id", "component", "hub", "block", "low", "high"))
        ends = np.flatnonzero(np.append((key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), True)) + 1
        pairs, start = [np.zeros((2, 0), np.int64)], 0
        for end in ends:
            earlier = keys[start:end, : int(np.argmax(keys[start] == key[start]))]
            for i in range(start, end - 1):
                if ids[i] != hub[i]:
                    ok = (component[i + 1 : end] != component[i]) & ((block[i + 1 : end] != block[i]) | (low[i] == high[i]))
                    at = i + 1 + np.flatnonzero(ok)
                    at = at[layout.near(signs[at], signs[i : i + 1])]
                    at = at[~(earlier[at - start] == earlier[i - start]).any(axis=1)]
                    pairs.append(np.stack([np.full(len(at), ids[i]), ids[at]]))
            start = end
        return pd.DataFrame(np.concatenate(pairs, axis=1).T, columns=["a", "b"])

    rest = saved(unsettled.join(signatures, "id").withColumn("task", task).groupBy("task").applyInPandas(between, "a long, b long"))
    parts = connected_components(confirmed(rest, sets, percent).select("a", "b").union(links.select("a", "b")))

    by_content = classes.join(parts, "id", "left").select(F.col("content").alias("_content"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id").alias("component_id")
    return (signed.join(by_content, signed["content"] == by_content["_content"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Each document's group of near copies, by three-word shingles of which at least 85% are shared."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85, size=3)
