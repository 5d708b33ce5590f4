"""Turn documents into fill-in-the-middle training texts.

A text is cut at two places, and its middle part moves to the end, behind markers that tell the
parts apart.  Texts are stored as independent zstandard frames with the number of characters up to
each, so that a place is found by its number and only the frames that hold a cut are split.
Results are written and checked frame by frame; the memory for a text is that of its compressed form and one frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.llm.text import add_columns

#: Bytes of text in a frame.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAMES = T.StructType([T.StructField("data", T.ArrayType(T.BinaryType())), T.StructField("ends", T.ArrayType(T.LongType()))])
_ARROW_FRAMES = pa.struct([("data", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))])
_PACK, _UNPACK = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class SeekableText:
    """A text in compressed frames; `ends` counts the characters up to the end of each."""

    def __init__(self, data: Iterable[bytes] = (), ends: Iterable[int] = ()):
        self.data, self.ends, self._open = list(data), list(ends), (-1, "")

    @classmethod
    def write(cls, parts: Iterable[bytes]) -> SeekableText:
        """Frames of the joined parts, each of which is whole characters in UTF-8."""
        out, waiting = cls(), b""
        for part in parts:
            waiting = waiting + part if waiting else part
            start = 0
            while len(waiting) - start >= FRAME:
                stop = start + FRAME
                while stop < len(waiting) and waiting[stop] & 0xC0 == 0x80:
                    stop -= 1
                out._add(waiting[start:stop])
                start = stop
            waiting = waiting[start:]
        if waiting:
            out._add(waiting)
        return out

    def _add(self, text: bytes) -> None:
        self.data.append(_PACK.compress(text))
        self.ends.append(len(self) + len(text.decode()))

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def frame(self, number: int) -> str:
        if self._open[0] != number:
            self._open = number, _UNPACK.decompress(self.data[number]).decode()
        return self._open[1]

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """The characters from start to stop, a frame at a time."""
        number = bisect_right(self.ends, start)
        while start < stop:
            before = self.ends[number - 1] if number else 0
            yield self.frame(number)[start - before : stop - before].encode()
            start, number = self.ends[number], number + 1

    def find(self, mark: str, start: int) -> int:
        """Where the mark stands first at or after start; -1 if nowhere."""
        kept, keep = "", len(mark) - 1
        for number in range(bisect_right(self.ends, start), len(self.ends)):
            before = self.ends[number - 1] if number else 0
            text = kept + self.frame(number)[max(start - before, 0) :]
            if (place := text.find(mark)) >= 0:
                return max(before, start) - len(kept) + place
            kept = text[-keep:] if keep else ""
        return -1

    def sha256(self) -> str:
        return sha256(self.read(0, len(self)))


def sha256(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def rearrange(text: SeekableText, form: str, first: int, last: int) -> SeekableText:
    """The text with its middle, from first to last, behind the rest and a marker before each part."""
    spans = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, len(text))}
    return SeekableText.write(part for mark in FORMS[form] for part in (mark.encode(), *text.read(*spans[mark])))


def restore(output: SeekableText, form: str) -> Iterator[bytes]:
    """The original text, from a rearranged one and its form alone."""
    if form not in FORMS:
        yield from output.read(0, len(output))
        return
    starts = [0]
    for mark in FORMS[form][1:]:
        starts.append(output.find(mark, starts[-1] + 3))
    spans = {mark: (start + 3, stop) for mark, start, stop in zip(FORMS[form], starts, [*starts[1:], len(output)], strict=True)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(*spans[mark])


def store_texts(docs: DataFrame) -> DataFrame:
    """Add `frames`, the compressed text, and `marked`, whether it holds a marker; the text itself goes.

    Null and empty texts have no frames.  Other columns stay, but for those of the added names.
    """
    marked = F.greatest(*(F.contains("text", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)))

    def pack(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = (SeekableText.write([text.as_py() or b""]) for text in batch.column("text").cast(pa.binary()))
        return {"frames": pa.array([{"data": t.data, "ends": t.ends} for t in texts], _ARROW_FRAMES)}

    rest = [c for c in docs.columns if c.lower() not in ("marked", "frames")]
    return add_columns(docs.select(*rest, F.coalesce(marked, F.lit(False)).alias("marked")), pack, frames=FRAMES).drop("text")


def fill_in_middle(stored: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, with_output: bool = True) -> DataFrame:
    """Rearrange stored texts at places drawn from the seed and doc_id, the same in every run.

    Adds n (characters), form (`psm`, `spm` or `plain`), prefix_chars and middle_chars (null if plain),
    output_sha256, restored_sha256 (of the text rebuilt from the output) and, with_output, the output's
    frames.  Texts that are empty or hold a marker stay plain, as do plain_percent of the others; of the rest
    spm_percent begin with the suffix.  A null doc_id draws like an empty one, repeated ids draw alike.
    Columns of the added names are replaced.
    """

    def fill(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for doc, marked, frames in zip(*(batch.column(c) for c in ("doc_id", "marked", "frames")), strict=True):
            text, doc = SeekableText(**frames.as_py()), doc.as_py()
            drawn = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
            a, b, c, d = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))
            n, form, output, cuts = len(text), "plain", text, (None, None)
            if n and not marked.as_py() and c % 100 < 100 - plain_percent:
                form = "spm" if d % 100 < spm_percent else "psm"
                first, last = sorted((a % (n + 1), b % (n + 1)))
                output, cuts = rearrange(text, form, first, last), (first, last - first)
            rows.append((n, form, *cuts, output.sha256(), sha256(restore(output, form)), {"data": output.data, "ends": output.ends} if with_output else None))
        return {name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())}

    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
             "output_sha256": pa.string(), "restored_sha256": pa.string(), "output": _ARROW_FRAMES}
    fields = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
              "output_sha256": T.StringType(), "restored_sha256": T.StringType()} | ({"output": FRAMES} if with_output else {})
    return add_columns(stored, fill, **fields)


def read_texts(frame: DataFrame, column: str = "output") -> DataFrame:
    """Add `text`, read from a column of frames."""

    def unpack(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = (SeekableText(**frames.as_py()) for frames in batch.column(column))
        return {"text": pa.array([b"".join(t.read(0, len(t))).decode() for t in texts], pa.string())}

    return add_columns(frame, unpack, text=T.StringType())


def infilling_digest(spark, folder: str) -> DataFrame:
    """Per document: where it was cut, and SHA-256 of the rearranged and of the restored text."""
    stored = store_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return fill_in_middle(stored, with_output=False).drop("marked", "frames")
