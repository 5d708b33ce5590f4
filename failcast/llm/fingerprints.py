"""Document fingerprints that allow texts of very different length to be compared.

A fingerprint keeps every shingle hash below a fixed share of the hash range.  The share is
the same for all texts, so fingerprints can be merged by union, and what two of them share
estimates how much of one text stands in the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes have 48 bits; those whose first two are zero are kept, one in four.
HASH_BITS, ZERO_BITS = 48, 2
ROWS_PER_RANGE, MOST_RANGES = 5_000, 1_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def add_fingerprint(frame: DataFrame, text: str, name: str, size: int = 5) -> DataFrame:
    """Add the sorted, kept hashes of the text's `size`-word shingles, A to Z in lower case.

    A shorter text is one shingle.  A text none of whose hashes is low enough keeps its lowest one, so
    only texts without words, and null ones, have an empty fingerprint.
    """
    words = F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), r"[\x20\x09-\x0D]+")
    frame = frame.withColumn("_words", F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))
    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(1), F.greatest(F.size("_words") - size + 1, F.lit(1)))).otherwise(F.array())
    frame = frame.withColumn("_shingles", F.transform(
        starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice("_words", i, size)), 64 - HASH_BITS))).drop("_words")
    frame = frame.withColumn("_low", F.filter("_shingles", lambda h: h < 1 << HASH_BITS - ZERO_BITS))
    lowest = F.array_compact(F.array(F.array_min("_shingles")))
    return frame.withColumn(name, F.array_sort(F.array_distinct(F.when(F.size("_low") > 0, F.col("_low")).otherwise(lowest)))).drop("_shingles", "_low")


def as_text(hashes: str) -> Column:
    """The fingerprint in hexadecimal digits, twelve for each hash."""
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")))


def likeness(one: str, two: str) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1; 1 if neither has any."""
    shared, both = F.size(F.array_intersect(one, two)), F.size(one) + F.size(two)
    return F.when(both == 0, 1.0).otherwise(shared / F.greatest(both - shared, F.lit(1)))


def containment(one: str, two: str) -> Column:
    """Estimated share of the shingles of text `one` that text `two` has too; 1 if `one` has none."""
    return F.when(F.size(one) == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / F.greatest(F.size(one), F.lit(1)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: its value in the row of the next higher doc_id; after the highest comes the lowest.

    Rows are cut into ranges of doc_id, and the first row of each range also goes to the end of the range before
    it, so no range needs another.  Rows without a doc_id count as the lowest; equal ones follow by their columns.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    found = docs.agg(F.min(ids).alias("low"), F.count("*").alias("n")).first()
    ranges = min(MOST_RANGES, found["n"] // ROWS_PER_RANGE + 1)
    cuts = docs.agg(F.percentile_approx(ids, [i / ranges for i in range(1, ranges + 1)], 100 * MOST_RANGES)).first()[0] or [0]
    starts = F.array(*(F.lit(s) for s in sorted({found["low"] or 0, *cuts[:-1]})))
    own = F.size(F.filter(starts, lambda s: s <= F.col("_id"))) - 1
    places = F.array(F.struct(F.col("_own").alias("at"), F.lit(False).alias("guest")),
                     F.when(F.array_contains(starts, F.col("_id")), F.struct(F.pmod(F.col("_own") - 1, F.size(starts)).alias("at"), F.lit(True).alias("guest"))))
    placed = docs.withColumn("_id", ids).withColumn("_own", own).withColumn("_place", F.explode(F.array_compact(places)))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", "_id", *columns)
    return (placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not _place.guest").drop("_id", "_own", "_place"))


def edited_fingerprints(spark, folder: str) -> DataFrame:
    """How well fingerprints see an edit: each document against itself with its second half replaced by the next one's start."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(add_fingerprint(docs, "text", "own"), ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - half), F.col("next_text").substr(F.lit(1), half))
    docs = add_fingerprint(docs.withColumn("edited", edited).drop("text", "next_text"), "edited", "changed")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"), containment("own", "changed").alias("contained_in_edited"))
