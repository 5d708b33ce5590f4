"""Exact nearest neighbours among binary codes, by multi-index hashing with growing radii.

A 64-bit code is cut into four segments, each with an index from value to codes.  A
query looks up, in every segment, all values within a radius, and verifies the full distance of what
it finds.  After radius r it has seen every code within a distance of 4 r + 3.  Once its k-th neighbour
lies within that, it is done; only the others go on to the next radius.

The k-th distance so far bounds the rest of the search: a farther code is dropped where it is
found, and the next radius is searched only in as many segments as the bound needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.llm.storage import saved

SEGMENTS, WIDTH = 4, 16


def binary_codes(vectors: DataFrame, seed: int = 11) -> DataFrame:
    """(id, code): on which side of 64 random planes each vector lies; null, empty and non-finite vectors have no code."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes: list[int | None] = []
            for vector in batch.column(1).to_pylist():
                x = np.array(vector if vector else [np.nan], float)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).normal(size=(64, len(x)))
                codes.append(int(np.packbits(planes[len(x)] @ x > 0).view(np.int64)[0]) if np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["id", "code"])

    return vectors.select(vectors.columns[:2]).toDF("id", "vector").select(F.col("id").cast("long"), "vector").mapInArrow(encode, "id long, code long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(id, neighbour, distance, rank): for each row of queries the k rows of codes at the smallest Hamming distance.

    Both tables have id and code; rows without either are left out.  A row is not its own neighbour; of equally near
    rows the lower ids come first.  Equal codes are searched as one, and each keeps its k + 1 lowest ids, more than
    any answer can need.  With fewer than k other rows, all of them are returned.
    """
    usable = "id is not null and code is not null"
    lowest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = saved(codes.where(usable).distinct().withColumn("n", lowest).where(F.col("n") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = saved(queries.where(usable).distinct())
    segments = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment")
    value = F.expr(f"cast(shiftrightunsigned(code, {WIDTH} * segment) & {(1 << WIDTH) - 1} as int)")
    index = saved(rows.select("*", segments).withColumn("value", value))
    anywhere = SEGMENTS * WIDTH
    open_queries = asked.select(F.col("code").alias("query"), F.lit(anywhere).alias("bound")).distinct()
    enough = F.least(F.lit(k + 1), F.lit(rows.agg(F.sum(F.size("ids"))).first()[0] or 0))
    best, answers = None, []
    for radius in range(WIDTH + 1):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int32)

        def around(batches: Iterator[pa.RecordBatch], flips: np.ndarray = flips) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(3).to_numpy()
                for start in range(0, len(values), 64):
                    part = batch.slice(start, 64)
                    again = pa.array(np.repeat(np.arange(len(part)), len(flips)))
                    yield pa.RecordBatch.from_arrays([*(part.column(i).take(again) for i in range(3)), pa.array((values[start : start + 64, None] ^ flips).ravel())],
                                                     names=["query", "bound", "segment", "value"])

        looked_up = (open_queries.select("query", "bound", F.col("query").alias("code"), segments).where(F.col("segment") <= F.col("bound") - SEGMENTS * radius)
                     .select("query", "bound", "segment", value.alias("value")))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        found = (looked_up.mapInArrow(around, "query long, bound int, segment int, value int").join(index, ["segment", "value"])
                 .where(distance <= F.col("bound")).select("query", "code", "ids", distance.alias("distance")))
        found = (found if best is None else found.unionByName(best.join(open_queries, "query", "left_semi"))).dropDuplicates(["query", "code"])
        # equally near codes can share a place, so all of the last needed distance are kept
        nearer = F.coalesce(F.sum(F.size("ids")).over(Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        best = saved(found.withColumn("nearer", nearer).where(F.col("nearer") < enough).drop("nearer"))
        reached = best.groupBy("query").agg(F.sum(F.size("ids")).alias("n"), F.max("distance").alias("far"))
        done = reached.where((F.col("n") >= enough) & (F.col("far") <= SEGMENTS * radius + SEGMENTS - 1)).select("query")
        answers.append(best.join(done, "query"))
        bounds = reached.where(F.col("n") >= enough).select("query", F.col("far").alias("bound"))
        open_queries = saved(open_queries.select("query").join(done, "query", "left_anti").join(bounds, "query", "left").fillna(anywhere, "bound"))
        if not open_queries.count():
            break
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return (asked.join(out.withColumnRenamed("code", "found"), asked["code"] == out["query"]).select("id", F.explode("ids").alias("neighbour"), "distance")
            .where("id <> neighbour").withColumn("rank", place).where(F.col("rank") <= k))


def similar_vectors(spark, folder: str) -> DataFrame:
    """The ten nearest of all vectors, by binary code, for every vector whose id is divisible by 100."""
    codes = saved(binary_codes(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")))
    out = nearest_codes(codes, codes.where("id % 100 = 0"))
    return out.select(F.col("id").alias("vec_id"), "rank", F.col("neighbour").alias("neighbour_id"), "distance")
