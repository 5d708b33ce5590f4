"""Remove passages that stand somewhere else too, in the same document or another.

Every run of `window` words is a window.  Windows are joined by hash with all others of the
corpus; Spark spreads the hashes over the cluster.  Words under a window that also starts at another place go, so
that no repeated window is missed, however the passages around it overlap.

Most windows are unique.  To leave them out early, each window is represented by
the smallest hash among its runs of `window` // 3 words: equal windows have equal
representatives, and a representative that stands at one place only rules out all
its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.membership import bitmap_of
from failcast.llm.storage import saved
from failcast.llm.text import add_columns, find_words, hash_shingles, hash_words, text_slices


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest (by `pick`) of each `width` consecutive values."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = pick(out[:-span], out[span:]), 2 * span
    return pick(out[: len(out) - (width - span)], out[width - span :]) if span < width else out


class Windows:
    """Hashes of all windows of a slice of texts, and each window's representative."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        starts, ends, self.first = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        self.count = np.maximum(np.diff(self.first) - window + 1, 0)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(self.count) - self.count, self.count)
        at = self.first[self.text] + self.start
        flat = np.array([0, len(words)])
        run = window // 3
        self.width = window - run + 1
        if len(at):
            self.hashes = hash_shingles(words, flat, window)[0][at].view(np.int64)
            self.runs = hash_shingles(words, flat, run)[0]
            self.chosen = _extreme(self.runs, self.width, np.minimum)[at]
        else:
            self.hashes, self.runs, self.chosen = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.at = at

    def representatives(self) -> np.ndarray:
        """Each place that represents a window, once."""
        if not len(self.at):
            return np.zeros(0, np.int64)
        of_place = np.zeros(len(self.runs) + self.width - 1, np.uint64)
        of_place[self.at + self.width - 1] = self.chosen
        best = _extreme(np.append(of_place, np.zeros(self.width - 1, np.uint64)), self.width, np.maximum)[: len(self.runs)]
        return self.runs[best == self.runs].view(np.int64)


def factors(found: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Greedy parse: spans of words [start, end) whose every window is found elsewhere; `found` holds window starts."""
    found = np.unique(found)
    breaks = np.flatnonzero(np.diff(found) > 1)
    return [(int(found[a]), int(found[b]) + window) for a, b in zip(np.append(0, breaks + 1), np.append(breaks, len(found) - 1), strict=True)] if len(found) else []


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` each word that lies in a window of `window` words found elsewhere too.

    All copies go, the first included.  Documents that lose words come back as
    their words joined by one blank, as do the others; null texts come back empty.  Adds
    n_words (before), n_removed and spans, the parsed factors as word positions.
    doc_id tells the documents apart: rows without one lose nothing but count as
    places, and rows that share one lose the words that any of them would lose.
    """
    texts = docs.select("text")

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                keys, times = np.unique(Windows(data, offsets, window).representatives(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.minimum(times, 2))], names=["place", "times"])

    shared = saved(texts.mapInArrow(representatives, "place long, times long").groupBy("place").agg(F.sum("times").alias("times"))
                   .where("times > 1").select("place"))
    wanted = bitmap_of(shared, shared.count())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                w = Windows(data, offsets, window)
                keep = wanted.test(w.chosen.view(np.int64))
                ids = batch.column(0).take(pa.array(row + w.text[keep]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(w.start[keep].astype(np.int32)), pa.array(w.hashes[keep])], names=["doc", "start", "hash"])

    index = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(windows, "doc long, start int, hash long")
    repeated = index.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    found = (index.join(repeated, "hash").groupBy(F.col("doc").alias("_found_doc")).agg(F.collect_list("start").alias("_found")))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, n_words, n_removed, spans = [], [], [], []
        for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_found"), strict=True):
            words = (text or b"").split()
            cuts = factors(starts.values.to_numpy(), window) if starts.is_valid else []
            kept, at = [], 0
            for start, end in cuts:
                kept += words[at:start]
                at = end
            kept += words[at:]
            texts.append(b" ".join(kept).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
            spans.append([{"start": a, "end": b} for a, b in cuts])
        return {"text": pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}

    joined = docs.join(found, docs["doc_id"] == found["_found_doc"], "left").drop("_found_doc")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    return add_columns(joined, cut, text=T.StringType(), n_words=T.LongType(), n_removed=T.LongType(), spans=span).drop("_found").select(
        *(c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "spans")), "n_words", "n_removed", "spans")


def repeated_passage_digest(spark, folder: str) -> DataFrame:
    """Per document: its words, how many lie in passages found elsewhere, and the SHA-256 of the words that stay."""
    out = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
