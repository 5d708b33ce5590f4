"""Score texts for quality with a kernel model on document statistics.

Each text is described by a few statistics of its bytes and words.  Random Fourier features
turn a Gaussian kernel on them into a linear model, whose ridge solution needs only the normal
equations; these are summed over the partitions of the labelled texts.  Isotonic regression
on texts kept apart turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.storage import saved
from failcast.llm.text import LOWER, add_columns, find_words, hash_shingles, hash_words, text_slices

FEATURES, FAN_IN, STEPS = 256, 16, 500
LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)) | (np.arange(256) >= 128)
#: Classes of bytes whose share in the text is a statistic: capitals, digits, line ends, sentence marks, other signs.
CLASSES = [np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:'\"?-")]
CLASSES.append(~np.any([*CLASSES, LETTERS, np.isin(np.arange(256), np.frombuffer(b" \t\r", np.uint8))], axis=0))
N_STATISTICS = len(CLASSES) + 7


def _upto(x: np.ndarray) -> np.ndarray:
    """Sum of all values before each place, and of all."""
    return np.append(0, np.cumsum(x))


def _shares_of_distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: distinct hashes over hashes; 1 if there are none."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    distinct = np.unique(hashes >> np.uint64(20) | text << np.uint64(44)) >> np.uint64(44)
    return np.where(count > 0, np.bincount(distinct.astype(np.int64), minlength=len(count)) / np.maximum(count, 1), 1.0)


def statistics(column: pa.Array) -> np.ndarray:
    """A row for each text; null texts are empty."""
    out = [np.zeros((0, N_STATISTICS))]
    for _, data, offsets in text_slices(column):
        starts, ends, first = find_words(data, offsets)
        words = hash_words(LOWER[data], starts, ends)
        size, count = np.diff(offsets), np.diff(first)
        share = [np.diff(_upto(kind[data])[offsets]) / np.maximum(size, 1) for kind in CLASSES]
        length = _upto(ends - starts)
        squares = _upto((ends - starts) ** 2.0)
        mean = np.diff(length[first]) / np.maximum(count, 1)
        spread = np.sqrt(np.maximum(np.diff(squares[first]) / np.maximum(count, 1) - mean**2, 0))
        same = np.zeros(len(words) + 1)
        same[1:-1] = words[1:] == words[:-1] if len(words) else 0
        repeats = np.diff(_upto(same[: len(words)])[first]) / np.maximum(count, 1)
        runs, begin = hash_shingles(words, first, 5)
        out.append(np.column_stack([*share, np.log1p(size), np.log1p(count), np.log1p(mean), np.log1p(spread), repeats,
                                    _shares_of_distinct(words, first), _shares_of_distinct(runs, begin)]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.centre) / self.scale, -5, 5)
        return np.column_stack([np.ones(len(x)), np.cos(x @ self.directions + self.phases) * (2 / FEATURES) ** 0.5])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.expand(part) @ self.weights for part in np.array_split(x, len(x) // 10_000 + 1)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The calibrated chance; within a step of it the margin still decides a little."""
        margin = self.margin(x)
        return np.clip(0.998 * np.interp(margin, self.raw, self.chance) + 0.002 * np.clip(margin, 0, 1), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step means of y along x (which is sorted), as points: weighted centre and mean of each step."""
    blocks: list[list[float]] = []
    for a, b, w in zip(x, y, weight, strict=True):
        blocks.append([a * w, b * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last, strict=True)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def describe_texts(docs: DataFrame) -> DataFrame:
    """Put `statistics`, a dozen numbers, in the place of `text`; null texts are described like empty ones."""

    def describe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"statistics": pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch.column("text")).ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))}

    return add_columns(docs, describe, statistics=T.ArrayType(T.DoubleType())).drop("text")


def _described(frame: DataFrame) -> DataFrame:
    return describe_texts(frame) if "text" in frame.columns else frame


def _add_up(sums: DataFrame, parts: int) -> Iterator[bytes]:
    """Sum the matrices of a table of `total` in steps, FAN_IN at a time, until few are left for the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part)
        yield pd.DataFrame({"total": [total.tobytes()]})

    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sums = sums.repartition(parts).mapInPandas(add, "total binary")
    return (row["total"] for row in sums.toLocalIterator())


def train_quality(labelled: DataFrame, width: float = 3.0, ridge: float = 1e-2) -> QualityModel:
    """Train on rows of text, or of its statistics, and quality (0 or 1); others are left out.  Every fourth text calibrates.

    All labelled texts are used.  The driver gets at most FAN_IN partial sums and at most STEPS steps of the margin.
    Without any usable row every score is 0.5.
    """
    names = [f"x{i}" for i in range(N_STATISTICS)]
    usable = _described(labelled.where(F.col("quality").isin(0, 1)))
    seen = saved(usable.select(*(F.col("statistics")[i].alias(n) for i, n in enumerate(names)), F.col("quality").cast("double").alias("y"),
                               F.pmod(F.xxhash64("statistics"), F.lit(4)).cast("int").alias("part")))
    spans = seen.agg(*(F.avg(n) for n in names), *(F.stddev_pop(n) for n in names)).first()
    centre, scale = np.array([x or 0.0 for x in spans], float).reshape(2, -1)
    random = np.random.default_rng(7)
    model = QualityModel(centre, np.maximum(scale, 1e-6), random.normal(size=(N_STATISTICS, FEATURES)) / width, random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.expand(batch[names].to_numpy())
            total += x.T @ np.column_stack([x, batch["y"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for part in _add_up(seen.where("part > 0").mapInPandas(normal_equations, "total binary"), seen.rdd.getNumPartitions()):
        total += np.frombuffer(part).reshape(total.shape)
    if not total[0, 0]:
        return model
    penalty = np.full(FEATURES + 1, ridge)
    penalty[0] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + np.diag(penalty), total[:, -1])

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = np.clip(np.round(model.margin(batch[names].to_numpy()) * STEPS / 2), -STEPS / 4, 3 * STEPS / 4).astype(int)
            yield pd.DataFrame({"step": step, "y": batch["y"]})

    steps = seen.where("part = 0").mapInPandas(margins, "step int, y double").groupBy("step").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("step").toPandas()
    if len(steps):
        model.raw, model.chance = isotonic(steps["step"].to_numpy() * 2 / STEPS, steps["y"].to_numpy(), steps["n"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Put quality, a probability, in the place of the text or its statistics; null texts are scored like empty ones.

    A column `quality` that docs has already is replaced.
    """

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
        return {"quality": pa.array(model.probability(found))}

    return add_columns(_described(docs), score, quality=T.DoubleType()).drop("statistics")


def quality_scores(spark, folder: str) -> DataFrame:
    """Every document's quality; a quarter of the documents by id is held out of training, to test the scores.

    Texts are read once; labels and scores meet only their statistics.
    """
    described = saved(describe_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = train_quality(described.where(~held_out).join(labels, "doc_id"))
    return score_quality(described, model).select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))
