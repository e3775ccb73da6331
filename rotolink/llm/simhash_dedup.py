"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's two 32-bit halves are its index segments.  Two fingerprints
within ``max_bits`` differ by few enough bits in one half that the small Hamming
balls around their values of that half overlap.  Every distinct fingerprint is
therefore entered under each value of the ball around each half; those that meet
under a value are compared over all 64 bits.  Of a bucket's links only as many
are kept as hold its members together, so a large group of near copies gives
links in proportion to its size, not its square.

Texts without words, NULL ones too, have fingerprint zero and are linked like
any other.  Documents with a NULL id are given their group's smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rotolink.llm.components import connected_components
from rotolink.llm.tables import stored, table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum([len(word) + 1 for word in words]))).tolist()
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[width:])], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for some in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return simhash(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def ball(bits: int) -> list[int]:
    """All 32-bit masks with up to ``bits`` bits set."""
    masks = {0}
    for _ in range(bits):
        masks |= {mask | 1 << i for mask in masks for i in range(32)}
    return sorted(masks)


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view("u8"))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within ``max_bits`` that hold together what all such links would."""
    rest = prints
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = differing(rest, one) <= max_bits
            found, rest = rest[near], rest[~near]
            front += list(found)
            yield from ((int(one), int(other)) for other in found)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``max_bits``."""
    # Of the bits that differ, one half has at most half: balls of half that radius meet.
    masks = F.array(*[F.lit(mask) for mask in ball((max_bits // 2 + 1) // 2)])
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32)
    entered = prints.select("print", F.explode(F.transform(masks, lambda m: F.struct(
        low.bitwiseXOR(m).alias("low"), high.bitwiseXOR(m).bitwiseXOR(F.lit(1 << 32)).alias("high")))).alias("at"))
    entered = entered.select("print", F.explode(F.array("at.low", "at.high")).alias("bucket"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, print_ = np.empty(0, "i8"), np.empty(0, "i8")
        for batch in chain(batches, [None]):
            if batch is not None:
                bucket = np.concatenate((bucket, batch["bucket"].to_numpy()))
                print_ = np.concatenate((print_, batch["print"].to_numpy()))
            starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
            # The last bucket may go on in the next batch.
            ends = np.append(starts[1:], len(bucket)) if batch is None else starts[1:]
            starts = starts[:len(ends)]
            two = starts[ends - starts == 2]
            near = two[differing(print_[two], print_[two + 1]) <= max_bits]
            found = set(zip(print_[near].tolist(), print_[near + 1].tolist()))
            for a, b in zip(*(x[ends - starts > 2].tolist() for x in (starts, ends))):
                found.update(spanning_links(print_[a:b], max_bits))
            if len(ends):
                bucket, print_ = bucket[ends[-1]:], print_[ends[-1]:]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return (entered.repartition("bucket").sortWithinPartitions("bucket", "print")
            .mapInArrow(link, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id): each document's fingerprint and the smallest id it is linked to."""
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(first.select("print"), max_bits)
    grouped = connected_components(links).withColumnRenamed("node", "print")
    of_print = first.join(grouped, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = of_print.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(of_print.join(least, "component").select("print", "component_id"), "print")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their group, with all their columns.

    Repeated rows of such a document are reduced to one; rows without an id stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.join(kept, named["doc_id"] == kept["_kept_id"], "left_semi").unionByName(docs.where("doc_id IS NULL"))
