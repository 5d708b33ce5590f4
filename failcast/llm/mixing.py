"""Mix sources to target weights, with documents that may belong to several sources.

Documents are summed by membership pattern (the set of their sources).  A
min-cost flow sends the patterns' tokens to the sources' quotas; using a
pattern's documents a second or third time costs more each time, so repetition is
spread as evenly as the quotas allow.  The flow says how often each pattern is taken;
of a last, partial round it takes documents in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failcast.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: About how many documents of a pattern are ordered together to end its partial round.
DOCUMENTS_PER_SLICE = 1_000
#: Amounts of words below this are rounding errors.
SMALL = 1e-6


def capped_shares(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share `total` by weight, no source above `most` times its size; what is over is shared among the others."""
    out, free = {s: 0.0 for s in sizes}, {s for s in sizes if sizes[s] > 0}
    while free:
        unit = total / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else unit * weights[s]
            total -= out[s]
        free = free - full if full else set()
    return out


def route(patterns: Mapping[tuple, int], quotas: Mapping[object, float], most: int) -> dict[tuple, float]:
    """Tokens to take from each pattern: a maximal flow to the quotas with the least repetition.

    Capacity is opened one repetition at a time, the cheapest first.  Where all sources of a
    pattern are full, another pattern's tokens move on to a source that has room.
    """
    flow = {(p, s): 0.0 for p in patterns for s in p}
    members = {s: [p for p in patterns if s in p] for s in quotas}
    taken, left = dict.fromkeys(patterns, 0.0), dict(quotas)
    for repeat in range(1, most + 1):
        for pattern, size in patterns.items():
            while (room := repeat * size - taken[pattern]) > SMALL:
                came: dict = dict.fromkeys(pattern)
                queue = list(pattern)
                for source in queue:
                    if left[source] > SMALL:
                        break
                    for p in members[source]:
                        for other in p if flow[p, source] > SMALL else ():
                            if other not in came:
                                came[other] = (source, p)
                                queue.append(other)
                else:
                    break
                moves, at = [], source
                while came[at]:
                    moves.append((*came[at], at))
                    at = came[at][0]
                amount = min([room, left[source], *(flow[p, a] for a, p, _ in moves)])
                for a, p, b in moves:
                    flow[p, a] -= amount
                    flow[p, b] += amount
                flow[pattern, at] += amount
                taken[pattern] += amount
                left[source] -= amount
    return taken


def mix_sources(docs: DataFrame, sources: Column, weights: Callable[[list], Mapping], most: int = 3, seed: int = 0) -> DataFrame:
    """Add how often to take each document so that every source comes near its target.

    sources: an array with the names of a document's sources (a null name is a source too; a null or
    empty array is the null source).  weights: gives each name's weight from the list of names,
    which is ordered by code point, null last.  All sources together get as many words as there
    are, and none more than `most` times its own.

    Adds size (words), source_size and target (summed over the document's sources), copies and
    taken (size times copies).  Documents that share a doc_id in a pattern are taken together; null texts
    have no words.  One row for each source and each pattern comes to the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    names = F.array_sort(F.array_distinct(F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))))
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.withColumns({"_pattern": F.to_json(names), "_names": names, "size": size}).select(*kept, "_pattern", "_names", "size")
    sized = saved(docs.select("doc_id", "_pattern", "_names", "size"))
    found = sized.groupBy("_pattern").agg(F.first("_names").alias("names"), F.sum("size").alias("size"), F.count("*").alias("n")).collect()

    patterns = {tuple(r["names"]): r["size"] for r in found}
    order = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in order}
    targets = capped_shares(sizes, weights(order), sum(patterns.values()), most)
    taken = route({p: patterns[p] for p in sorted(patterns, key=lambda p: [order.index(s) for s in p])}, targets, most)
    rows = []
    for r in found:
        own = tuple(r["names"])
        whole = min(most, int((taken[own] + SMALL) // r["size"])) if r["size"] else 1
        rest = max(0.0, taken[own] - whole * r["size"])
        rows.append((r["_pattern"], sum(sizes[s] for s in own), sum(targets[s] for s in own), whole, rest, r["n"] // DOCUMENTS_PER_SLICE + 1))
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        rows, "_pattern string, source_size long, target double, _whole long, _rest double, _slices long"))

    # a partial round takes whole slices of documents in order, then from the slice that would be too much what still fits
    piece = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_slices"))
    sliced = sized.join(plan, "_pattern").withColumn("_slice", piece)
    upto = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_slice"))
    ends = saved(sliced.where(F.col("_rest") > SMALL).groupBy("_pattern", "_slice", "_rest").agg(F.sum("size").alias("words"))
                 .withColumn("upto", upto).where((F.col("upto") > F.col("_rest")) & (F.col("upto") - F.col("words") <= F.col("_rest")) & (F.col("words") > 0))
                 .select("_pattern", F.col("_slice").alias("_end"), (F.col("_rest") - F.col("upto") + F.col("words")).alias("_room")))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows, room, fits = rows.sort_values(["turn", "doc_id"]), rows["_room"].iloc[0], []
        for words in rows["size"]:
            fits.append(words <= room)
            room -= words * fits[-1]
        over = rows["size"].where(~np.array(fits))
        if over.min() < 2 * room:  # one more comes nearer than none
            fits[over.argmin()] = True
        return rows.loc[fits, ["_pattern", "doc_id"]]

    last = (sliced.join(F.broadcast(ends), "_pattern").where("_slice = _end").groupBy("_pattern", "doc_id", "_room").agg(F.sum("size").alias("size"))
            .withColumn("turn", F.xxhash64("doc_id", F.lit(seed + 1))).groupBy("_pattern").applyInPandas(fill, "_pattern string, doc_id long")
            .withColumn("_last", F.lit(1)))
    more = (F.coalesce(F.col("_slice") < F.col("_end"), F.lit(False)) | F.col("_last").isNotNull()).cast("long")
    return (docs.join(plan, "_pattern").withColumn("_slice", piece).join(F.broadcast(ends), "_pattern", "left").join(F.broadcast(last), ["_pattern", "doc_id"], "left")
            .withColumn("copies", F.col("_whole") + more).withColumn("taken", F.col("copies") * F.col("size")).select(*kept, *added))


def by_position(names: list) -> dict:
    """Weights 1, 2 and 3 in turn."""
    return dict(zip(names, cycle((1, 2, 3))))


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs, F.array("source"), by_position).select("doc_id", "size", "source_size", "target", "taken", "copies")
