"""Score texts for toxicity by how well they compress.

Two zstandard dictionaries are trained: one on ordinary text, one that also holds the words
that set toxic texts apart.  A text is cut into windows of a few words, and each window is
compressed with both.  Where the toxic dictionary saves bytes, the window holds something
that toxic texts say.  The savings over a text become a probability by a logistic
calibration on labelled texts that the dictionaries were not trained on.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.storage import saved
from failcast.llm.text import add_columns

#: Labelled texts of each class that training uses at most, and their length in characters.
SAMPLE = 4_000
SAMPLE_CHARS = 50_000
WINDOW = 8
#: Bytes of a word that may tell texts apart.
STEMS = range(5, 9)
#: Toxic texts that must hold a stem, how many times as frequent it must be there, and the share of stems chosen by accident.
LEAST, LIFT, FALSE_SHARE = 3, 5, 0.01


def _windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" %b " % b" ".join(words[i : i + WINDOW]) for i in range(0, len(words), WINDOW)]


def _stem_counts(texts: list[bytes]) -> Counter:
    """In how many texts each word stem stands; those that only copy it with the words around it count once."""
    counts, known = Counter(), set()
    for text in sorted(set(texts)):
        words = [b"", *text.lower().split(), b""]
        places = {hash(place): place[1] for place in zip(words, words[1:], words[2:])}
        counts.update({w[:n] for place, w in places.items() if place not in known for n in STEMS})
        known.update(places)
    return counts


@lru_cache(100_000)
def chance(hits: int, trials: int, share: float) -> float:
    """How likely at least so many of the trials are hits, when each is one with the chance share."""
    if hits <= trials * share:
        return 1.0
    ways = math.lgamma(trials + 1) - math.lgamma(hits + 1) - math.lgamma(trials - hits + 1)
    term = total = math.exp(ways + hits * math.log(share) + (trials - hits) * math.log1p(-share))
    while hits < trials and term > 1e-12 * total:
        term *= (trials - hits) / (hits + 1) * share / (1 - share)
        hits += 1
        total += term
    return total


def distinctive_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """For each word stem that sets toxic texts apart, its most frequent word; the most frequent stem last.

    Such a stem stands in LEAST toxic texts or more, is at least LIFT times as frequent there as in ordinary
    texts, and is so by more than chance: of all stems found, about one in a hundred is there by accident.
    What share of the toxic texts holds it does not matter, so that rare terms and languages count too.
    Stems are the shortest that set the texts apart, so that inflected and compound words count together.
    """
    if not toxic or not ordinary:
        return []
    often, seldom = _stem_counts(toxic), _stem_counts(ordinary)
    sizes = len(set(toxic)), len(set(ordinary))
    share = sizes[0] / sum(sizes)
    by_chance = sorted((chance(n, n + seldom[s], share), s) for s, n in often.items() if n >= LEAST)
    last = max((i for i, (p, _) in enumerate(by_chance, 1) if p <= FALSE_SHARE * i / len(often)), default=0)
    apart = {s for _, s in by_chance[:last] if often[s] * sizes[1] >= LIFT * (seldom[s] + 0.5) * sizes[0]}
    apart = {s for s in apart if not any(s[:n] in apart for n in STEMS if n < len(s))}
    words = Counter(w for text in set(toxic) for w in set(text.lower().split()) if any(w[:n] in apart for n in STEMS))
    best = {w[:n]: w for w in sorted(words, key=lambda w: (words[w], w)) for n in STEMS if w[:n] in apart}
    return list(dict.fromkeys(best[s] for s in sorted(apart, key=lambda s: (often[s], s))))


@dataclass
class ToxicityModel:
    """Two dictionaries of the same size and the weights of the calibration."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def savings(self, texts: list[bytes | None]) -> np.ndarray:
        """Per text: the largest saving of a window, their sum, and the sum over the root of the number of windows."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, min_match=5, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_dict_id=0, write_checksum=0)
        plain, toxic = (zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                        for x in (self.ordinary, self.toxic))
        out = np.zeros((len(texts), 3))
        for row, text in zip(out, texts, strict=True):
            if windows := _windows(text or b""):
                saving = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in windows])
                row[:] = saving.max(), saving.sum(), saving.sum() / len(saving) ** 0.5
        return out

    def probability(self, savings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(savings) @ self.weights, -30, 30)))


def _terms(savings: np.ndarray) -> np.ndarray:
    x = np.sign(savings) * np.log1p(np.abs(savings))
    return np.column_stack([np.ones(len(x)), x, savings[:, 0] / 4, np.maximum(savings[:, 0] - 3, 0), savings[:, 2]])


def fit_logistic(x: np.ndarray, y: np.ndarray, stands_for: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic weights by Newton steps, each row counted stands_for times; the first column is the constant, which is not shrunk."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (stands_for * p * (1 - p))) @ x + np.diag(penalty), x.T @ (stands_for * (y - p)) - penalty * weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _choose(labelled: DataFrame) -> DataFrame:
    """At most SAMPLE usable rows of each class, in an order that depends on the text alone."""
    usable = labelled.where(F.col("length").between(1, SAMPLE_CHARS))
    return usable.where("toxic = 1").orderBy("turn").limit(SAMPLE).union(usable.where("toxic = 0").orderBy("turn").limit(SAMPLE))


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"turn": F.xxhash64("text"), "length": F.length("text")})


def train_toxicity(labelled: DataFrame, labels: DataFrame | None = None) -> ToxicityModel:
    """Train on rows of text and toxic (0 or 1); others are left out.

    Labels may also come as a table of doc_id and toxic.  Then only ids and hashes are joined with it, and just the
    chosen texts are fetched.

    At most SAMPLE texts of each class are used, in an order that depends on the text alone, and
    none of more than SAMPLE_CHARS characters.  Two thirds make the dictionaries (of the ordinary ones the
    first 2,000), the rest the calibration, where each class weighs as much as it does among all labelled rows, so that
    a score means the same for any number of them.  Without any toxic text every score is near 0.
    """
    known = F.col("toxic").isin(0, 1)
    if labels is None:
        keys = _with_keys(labelled.where(known).select("text", "toxic"))
        sample = saved(_choose(keys))
    else:
        docs = _with_keys(labelled.select("doc_id", "text"))
        keys = saved(docs.drop("text").join(labels.where(known).select("doc_id", "toxic"), "doc_id"))
        chosen = _choose(keys).select("doc_id", "turn", "toxic").distinct()  # at most 2 * SAMPLE ids
        sample = saved(docs.join(F.broadcast(chosen), ["doc_id", "turn"]))
    rows = {r["toxic"]: r["count"] for r in keys.groupBy("toxic").count().collect()}
    part = F.pmod("turn", F.lit(3))
    texts = sample.where(part > 0).select("text", "toxic").toPandas()
    toxic, ordinary = ([t.encode() for t in texts["text"][texts["toxic"] == k]] for k in (1, 0))
    windows = [w for text in ordinary[:2000] for w in _windows(text)]
    try:
        common = zstandard.train_dictionary(16_384, windows).as_bytes()[-12_000:]
    except zstandard.ZstdError:  # too little text to train on
        common = b"".join(windows)[-12_000:]
    apart = b" %b " % b" ".join(distinctive_words(toxic, ordinary))
    model = ToxicityModel(common + bytes(len(apart)), common + apart, np.zeros(0))

    def measure(batches):
        for batch in batches:
            found = model.savings([t.encode() for t in batch["text"]])
            yield pd.DataFrame(found, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    seen = sample.where(part == 0).repartition(16).mapInPandas(measure, "a double, b double, c double, toxic int").toPandas()
    x, y = seen[["a", "b", "c"]].to_numpy(), seen["toxic"].to_numpy(float)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    stands_for = np.array([rows[k] for k in y]) / np.where(y == 1, (y == 1).sum(), (y == 0).sum())
    model.weights = fit_logistic(_terms(x), y, stands_for / (stands_for.mean() if len(y) else 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity, a probability, to docs; null and empty texts get that of a text without any sign of it.

    A column `toxicity` that docs has already is replaced.
    """

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"toxicity": pa.array(model.probability(model.savings(batch.column("text").cast(pa.binary()).to_pylist())))}

    return add_columns(docs, score, toxicity=T.DoubleType())


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Every document's toxicity; every fifth document by id is held out of training, to test the scores."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").cast("int"))
    model = train_toxicity(docs.where(~held_out), labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
