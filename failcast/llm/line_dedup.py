"""Drop lines that other documents hold too.

A line's key is the line without blanks at its ends, A to Z in lower case.
Keys are counted by Spark; those that several documents hold go into a sharded
index: a minimal perfect hash gives each key a place in compact arrays of
fingerprints, counts and owners.  The documents' keys are sent to their shard
and looked up there, in bulk.  Keys so common that one shard would get far more
than its share (at most 1,000 can be) form a shard of their own that every task
holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.storage import saved
from failcast.llm.text import BLANKS, add_columns, mix

#: Lines looked up in one shard, and the most keys that can be common: one in so many of all lines.
LINES_PER_SHARD = 50_000
MOST_COMMON = 1_000


class PerfectHash:
    """Maps each of n distinct 64-bit keys to its own place below n, in about four bits a key.

    Each level gives a key one bit; keys that share a bit go on to the next level.
    A key that is not in the set gets any place or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed = [], 0
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            slot = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before[:-1]))
            placed, keys = int(before[-1]), keys[~alone[slot]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            slot = self._slots(keys[rest], level, 64 * len(words))
            word, bit = words[slot >> 6], np.uint64(1) << (slot & 63).astype(np.uint64)
            hit = (word & bit) != 0
            place[rest[hit]] = (before[slot >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            rest = rest[~hit]
        return place


class LineIndex:
    """Which repeated lines a document loses: those that a document of a lower id holds."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray, owners: np.ndarray):
        keys = keys.astype(np.int64).view(np.uint64)
        self.place = PerfectHash(keys)
        order = np.argsort(self.place(keys))
        self.fingerprint, self.count, self.owner = keys[order], documents[order].astype(np.int64), owners[order]

    def dropped(self, keys: np.ndarray, ids: np.ndarray, min_documents: int) -> np.ndarray:
        keys = keys.astype(np.int64).view(np.uint64)
        place = self.place(keys)
        found = place >= 0
        found[found] = self.fingerprint[place[found]] == keys[found]
        found[found] = (self.count[place[found]] >= min_documents) & (self.owner[place[found]] != ids[found])
        return found


def line_keys(text: bytes, min_chars: int) -> list[int | None]:
    """A signed 64-bit hash of each line's key; None for keys of fewer than min_chars code points."""
    out: list[int | None] = []
    for line in text.split(b"\n"):
        key = line.strip(BLANKS).lower()
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append(xxhash.xxh3_64_intdigest(key) - (1 << 63) if long else None)
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Cut from `text` every line whose key min_documents documents hold, except in the lowest doc_id holding it.

    Adds n_lines (before) and n_dropped; a null or empty text is one empty line
    and comes back empty.  Rows of one doc_id count as one document; rows without a
    doc_id are left as they are and count nowhere.  Other columns stay, but for
    those named like the added ones.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                own = {k for k in line_keys(text, min_chars) if k is not None}
                keys += own
                ids += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], names=["line", "doc"])

    lines = saved(docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(split, "line long, doc long"))
    total = lines.count()
    repeated = saved(lines.groupBy("line").agg(F.count("*").alias("documents"), F.min("doc").alias("owner"), F.max("doc").alias("last"))
                     .where((F.col("owner") < F.col("last")) & (F.col("documents") >= min_documents)).drop("last"))
    top = repeated.where(F.col("documents") * MOST_COMMON >= F.lit(total)).toPandas()
    common = LineIndex(*(top[c].to_numpy(np.int64) for c in ("line", "documents", "owner")))
    rare = ~F.col("line").isin(top["line"].tolist()) if len(top) else F.lit(True)
    shard = F.pmod(F.col("line"), F.lit(total // LINES_PER_SHARD + 1)).alias("shard")

    def look_up(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex(*(entries[c].to_numpy(np.int64) for c in ("line", "documents", "owner")))
        keys, ids = asked["line"].to_numpy(np.int64), asked["doc"].to_numpy(np.int64)
        return asked.loc[index.dropped(keys, ids, min_documents), ["doc", "line"]]

    found = (repeated.where(rare).select("*", shard).groupBy("shard")
             .cogroup(lines.where(rare).select("*", shard).groupBy("shard")).applyInPandas(look_up, "doc long, line long")
             .groupBy(F.col("doc").alias("_found_doc")).agg(F.collect_set("line").alias("_found")))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, n_lines, n_dropped = [], [], []
        ids = batch.column("doc_id").to_pylist()
        for doc, text, gone in zip(ids, batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_found").to_pylist(), strict=True):
            parts = (text or b"").split(b"\n")
            kept = parts
            if doc is not None and text:
                keys = line_keys(text, min_chars)
                known = [k for k in set(keys) if k is not None]
                lost = common.dropped(np.array(known, np.int64), np.full(len(known), doc), min_documents)
                gone = {k for k, x in zip(known, lost, strict=True) if x}.union(gone or ())
                kept = [part for part, k in zip(parts, keys, strict=True) if k not in gone]
            texts.append(b"\n".join(kept).decode())
            n_lines.append(len(parts))
            n_dropped.append(len(parts) - len(kept))
        return {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}

    joined = docs.join(found, docs["doc_id"] == found["_found_doc"], "left").drop("_found_doc")
    return add_columns(joined, cut, text=T.StringType(), n_lines=T.LongType(), n_dropped=T.LongType()).drop("_found").select(
        *(c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")


def repeated_line_digest(spark, folder: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and go, and the SHA-256 of the text that stays."""
    out = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
