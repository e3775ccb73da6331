"""Quality rules for documents: counted base rules and a language-likeness score.

The score is a log-likelihood ratio between two multinomials over hashed words
and word pairs: one of trusted target texts, one of the raw corpus.  It is
divided by the number of hashed items, so long and short texts compare.  Every
document at or above a fixed threshold is kept; nothing is drawn at random.

Words are runs of characters other than blanks, tabs and line ends.  NULL texts
have none and fail the base rules.  Rows that repeat a document's id and text
are judged alike.  Without trusted texts the base rules alone decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolink.llm.tables import stored, table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
BUCKETS = 1 << 16
# Mean log ratio per hashed item from which a text is kept.
KEPT_FROM = -0.2

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda word: word != "")


def base_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the base rules use to a table with columns text and words.

    A word counts as repeated if it is in a window of five words that the text
    has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("words")
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    windows = F.when(n >= WINDOW, F.transform(
        F.slice("hashes", F.lit(1), n - (WINDOW - 1)),
        lambda first, i: F.xxhash64(first, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))).otherwise(F.array().cast("array<long>"))
    counted = (
        docs.withColumn("n_words", n.cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn("hashes", hashes)
        .withColumn("windows", windows)
    )
    # Windows in order of hash, then place: equal neighbours are repeats.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    last = F.size("placed") - 1
    repeated = F.filter("placed", lambda one, k: (
        (k > 0) & (F.get("placed", F.greatest(k - 1, F.lit(0)))["h"] == one["h"])
        | (k < last) & (F.get("placed", k + 1)["h"] == one["h"])))
    starts = F.sort_array(F.transform(repeated, lambda one: one["i"]))
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(WINDOW), i - done["at"])).alias("n"), i.alias("at")))["n"]
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return (
        counted.withColumn("placed", F.when(has_repeats, placed))
        .withColumn("starts", F.when(F.col("placed").isNotNull(), starts))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("windows", "placed", "starts")
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def items(hashes: str) -> Column:
    """Buckets of a text's words and neighbouring word pairs, from its word hashes."""
    def pair(one: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(one, F.get(hashes, i + 1)), F.lit(BUCKETS))

    return F.concat(F.transform(hashes, lambda one: F.pmod(one, F.lit(BUCKETS))), F.transform(hashes, pair))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with an array: for each bucket the log of its count in trusted texts over the count that
    trusted texts of the same length would have at the bucket's share of all texts.

    Both counts are raised by one.  A bucket too rare to be expected in the trusted texts thus weighs
    about 0, and so does one that is equally common in both, however much text there is of either.

    ``docs`` has doc_id and text; ``trusted`` lists ids.
    """
    ids = trusted.select(F.col("doc_id").alias("_trusted_id")).distinct()
    # Texts are joined rather than their hashes, which take more room in a shuffle.
    # Trusted ids grow with the corpus, so they are always joined by sorting and never sent to every task.
    marked = (docs.select("doc_id", "text").join(ids.hint("merge"), F.col("doc_id") == F.col("_trusted_id"), "left")
              .withColumn("words", words("text"))
              .select("_trusted_id", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")))
    counts = (marked.select(F.col("_trusted_id").isNotNull().cast("long").alias("target"),
                            F.explode(items("hashes")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("target").alias("target")))
    # All buckets, seen or not, in one array of fixed length.
    every = docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    one = every.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"), F.sort_array(F.collect_list(
        F.struct("bucket", F.coalesce("target", F.lit(0)).alias("target"), F.coalesce("raw", F.lit(0)).alias("raw")))).alias("each"))
    ratio = F.transform("each", lambda b: F.log(
        (b["target"] + 1) / (b["raw"] / F.col("all_raw") * F.col("all_target") + 1)))
    return one.select(F.when(F.col("all_target") > 0, ratio).alias("weights"))


def judged(docs: DataFrame, trusted: DataFrame, columns: list[str]) -> DataFrame:
    """(row, verdict): some columns of each row of ``docs``, and its text's counts, base verdict, mean log ratio and final verdict."""
    weights = log_ratios(docs, trusted).scalar()
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    counted = base_counts(rows.withColumn("words", words("text")))
    total = F.aggregate("items", F.lit(0.0), lambda sum_, b: sum_ + F.get("weights", b))
    verdicts = (
        counted.withColumn("items", items("hashes")).withColumn("weights", weights)
        .withColumn("log_ratio", F.coalesce(F.try_divide(total, F.size("items")), F.lit(0.0)))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= KEPT_FROM))
    )
    # Stored, as a filter on the verdict would otherwise be moved into the word arrays and computed for each word.
    return stored(verdicts.select("row", F.struct(*COUNTS, "base_failed", "kept", "log_ratio").alias("verdict")), "verdicts")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    return judged(docs, trusted_documents(labels), docs.columns).where("verdict.kept").select("row.*")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    trusted = trusted_documents(table(spark, root, "labels"))
    return judged(table(spark, root, "documents"), trusted, ["doc_id"]).select("row.doc_id", "verdict.*")
