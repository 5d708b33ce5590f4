"""A bitmap of bounded size that tells tasks which keys cannot matter.

It only saves work: a key that is in the set always passes, one that is not
may pass too, so whatever follows has to be exact by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.text import mix

#: 32 MB at most, reached at some 17 million keys; with more keys fewer others are kept out.
MAX_BITS = 1 << 28
BITS_PER_PAGE = 1 << 16


class Bitmap:
    def __init__(self, bits: int):
        self.bits, self.words = bits, np.zeros(bits // 8, np.uint8)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.int64).view(np.uint64)) % np.uint64(self.bits)).astype(np.int64)

    def test(self, keys: np.ndarray) -> np.ndarray:
        slot = self.slots(keys)
        return (self.words[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def bitmap_of(keys: DataFrame, count: int) -> Bitmap:
    """The bitmap of a one-column table of long keys, of which there are about `count`."""
    out = Bitmap(min(MAX_BITS, max(BITS_PER_PAGE, 1 << (16 * count).bit_length())))
    column = keys.columns[0]

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = np.unique(out.slots(batch[column].to_numpy()))
            yield pd.DataFrame({"page": slot // BITS_PER_PAGE, "bit": slot % BITS_PER_PAGE})

    def page(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BITS_PER_PAGE, bool)
        bits[rows["bit"]] = True
        return pd.DataFrame({"page": rows["page"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    pages = (keys.mapInPandas(slots, "page long, bit long").distinct().groupBy("page").applyInPandas(page, "page long, bits binary"))
    for row in pages.toLocalIterator():
        at = row["page"] * BITS_PER_PAGE // 8
        out.words[at : at + BITS_PER_PAGE // 8] = np.frombuffer(row["bits"], np.uint8)
    return out
