"""Find benchmark items inside documents.

Documents are cut into windows of a few words, sized so that any copy of an item
holds at least one whole window.  Each item gives such a window at every offset.
Short items need shorter windows; they get windows of their own, so that one of
them adds no candidates for the others.  Windows are compared by SimHash of their words: a fingerprint
is split into four blocks, and two within three bits agree in one block, so a
join on blocks finds every pair within that radius.  A match tells where in the
document the item would start; there the words are compared exactly, by the
weighted similarity of five-word shingles, a repeated shingle counting each time.

Words are runs of letters and digits, ignoring case.  Items shorter than five
words are one shingle; items and documents without words match nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.llm.tables import stored, table, without

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 3
BLOCK_BITS = 64 // (RADIUS + 1)
LONGEST_WINDOW = 7
# Benchmark rows up to this number (some 100 MB) are sent to every executor; more are shuffled.
BROADCAST_ROWS = 2_000_000


def word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def majority(hashes: list[Column]) -> Column:
    """The SimHash of some word hashes: each bit that is set in more than half of them.

    Bit counts of all 64 places are added up at once: ``sums[k]`` holds binary digit k of each.
    """
    zero = F.lit(0).cast("long")
    sums = [zero] * len(hashes).bit_length()
    for carry in hashes:
        for k, digit in enumerate(sums):
            sums[k], carry = digit.bitwiseXOR(carry), digit.bitwiseAND(carry)
    half = len(hashes) // 2
    more, equal = zero, F.bitwise_not(zero)
    for k in reversed(range(len(sums))):
        if half >> k & 1:
            equal = equal.bitwiseAND(sums[k])
        else:
            more = more.bitwiseOR(equal.bitwiseAND(sums[k]))
            equal = equal.bitwiseAND(F.bitwise_not(sums[k]))
    return more


def windows(hashed: DataFrame, width: int, step: int, keep: list[str]) -> DataFrame:
    """(keep, at, print, block): fingerprints of windows of ``width`` words, one row for each block."""
    starts = F.when(F.size("hashes") >= width, F.sequence(F.lit(0), F.size("hashes") - width, F.lit(step)))
    cut = hashed.select(*keep, F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("at"), *[F.get("hashes", i + k).alias(f"h{k}") for k in range(width)]))).alias("w"))
    prints = cut.select(*keep, "w.at", majority([F.col(f"w.h{k}") for k in range(width)]).alias("print"))
    blocks = [F.shiftrightunsigned("print", BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) + (k << BLOCK_BITS)
              for k in range(RADIUS + 1)]
    return prints.select(*keep, "at", "print", F.explode(F.array(*blocks)).alias("block"))


def shingles(hashed: DataFrame, width: int, keep: list[str]) -> DataFrame:
    """(keep, place, shingle) for each run of ``width`` words."""
    run = F.when(F.size("hashes") >= width, F.transform(
        F.slice("hashes", F.lit(1), F.size("hashes") - (width - 1)),
        lambda _, i: F.xxhash64(*[F.get("hashes", i + k) for k in range(width)])))
    return hashed.select(*keep, F.posexplode(run).alias("place", "shingle"))


def window_words() -> Column:
    """Words of the windows for an item: any stretch of twice as many less one holds a whole window.

    A copy that is similar enough lacks at most a ninth of the shingles, so no more words than that at its edges.
    """
    whole = F.size("hashes") - F.floor(F.col("n_shingles") / 9)
    return F.least(F.floor((whole + 1) / 2), F.lit(LONGEST_WINDOW)).cast("int")


def candidates_of(hashed: DataFrame, items: DataFrame, width: int, bounded: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, item_id, n_shingles, start): where items may begin in documents, by windows of ``width`` words."""
    theirs = windows(items.where(F.col("width") == width), width, 1, ["item_id", "n_shingles"]).withColumnsRenamed(
        {"at": "offset", "print": "item_print"})
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return (windows(hashed, width, width, ["doc_id"]).join(bounded(theirs), "block").where(near)
            .select("doc_id", "item_id", "n_shingles", (F.col("at") - F.col("offset")).alias("start")).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, at_word, similarity): the best match of each item found in each document."""
    items = (benchmark.select("item_id", word_hashes("text").alias("hashes")).where(F.size("hashes") > 0).distinct()
             .withColumn("n_shingles", F.greatest(F.size("hashes") - (SHINGLE_WORDS - 1), F.lit(1)))
             .withColumns({"width": window_words(), "shingle_words": F.least(F.size("hashes"), F.lit(SHINGLE_WORDS))}))
    items = stored(items, "items")
    # At most a row for each pair of window and shingle length.
    sizes = items.groupBy("width", "shingle_words").agg(F.sum(F.size("hashes")).alias("words")).collect()
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, at_word int, similarity double")
    # Each window is a row in every block.
    small = sum(size["words"] for size in sizes) * (RADIUS + 1) <= BROADCAST_ROWS
    bounded = F.broadcast if small else lambda df: df
    hashed = docs.select("doc_id", word_hashes("text").alias("hashes"))
    candidates = reduce(DataFrame.unionByName, [
        candidates_of(hashed, items, width, bounded) for width in sorted({size["width"] for size in sizes})])

    widths = sorted({size["shingle_words"] for size in sizes})
    own = [shingles(items.where(F.col("shingle_words") == w), w, ["item_id"])
           .groupBy("item_id", "shingle").agg(F.count("*").alias("in_item")) for w in widths]
    found = reduce(DataFrame.unionByName, [
        shingles(hashed, w, ["doc_id"]).join(bounded(part), "shingle") for w, part in zip(widths, own)])
    shared = (candidates.join(found, ["doc_id", "item_id"])
              .where("place >= start AND place < start + n_shingles")
              .groupBy("doc_id", "item_id", "start", "n_shingles", "shingle", "in_item").agg(F.count("*").alias("in_doc"))
              .groupBy("doc_id", "item_id", "start", "n_shingles").agg(F.sum(F.least("in_item", "in_doc")).alias("shared")))
    similarity = F.col("shared") / (2 * F.col("n_shingles") - F.col("shared"))
    return (shared.withColumn("similarity", similarity).where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", F.greatest(-F.col("best.before"), F.lit(0)).alias("at_word"), "best.similarity"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return without(docs, contaminated(docs, benchmark))
