"""Find benchmark items in documents: item-sized windows, SimHash blocks, then exact shingle similarity.

All steps are DataFrame expressions.  A window that is similar enough to an item must hold one of a few of its
shingles, so only windows around such a shingle are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints this close are compared exactly: within 15 bits, one of eight bytes differs in one bit at most.
#: Texts of 20 to 70 words with a similarity of 0.8 differ in about 10 bits.
RADIUS = 15
BYTES = 8
#: What separates words, besides white space: ASCII, Latin and general punctuation.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{206F}\x{3000}-\x{303F}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE)])


def _with_shingles(df: DataFrame, name: str) -> DataFrame:
    """Add hashes of all runs of five ``words``, where a repeated run counts as another one each time."""
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0))), lambda i: _shingle(F.col("words"), i))
    earlier = F.transform("runs", lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice("runs", 1, i), lambda x: x == h))))
    return df.withColumn("runs", runs).withColumn(name, earlier).drop("runs")


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is set if over half of the shingles have it set."""
    def with_bit(bits: Column, k: Column) -> Column:
        having = F.size(F.filter(shingles, lambda h: F.getbit(h, k) == 1))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        return F.when(having * 2 > F.size(shingles), bits.bitwiseOR(one)).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _blocks(value: Column) -> Column:
    """The eight bytes of a fingerprint, each with its position added as 256 times 0 to 7."""
    return F.transform(F.sequence(F.lit(0), F.lit(BYTES - 1)), lambda k: F.call_function(
        "shiftright", value, k * 8).bitwiseAND(F.lit(255)) + k * 256)


def _anchors(items: DataFrame) -> DataFrame:
    """(hash, n_words, offset): shingles of which a similar window holds at least one, and where it then starts.

    Of m shingles at most m/9 can be missing at a similarity of 0.8, so the m/9 + 1 longest ones are enough.
    Words added or left out move the rest of the item by up to m/9 - 4 words; those starts are listed too.
    """
    m = F.size("words") - SHINGLE + 1
    missing = F.floor(m * F.lit((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9).cast("int")
    runs = F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.struct(
        (-F.length(F.concat_ws(" ", F.slice("words", i + 1, SHINGLE)))).alias("order"), i.alias("at")))
    slack = F.greatest(missing - SHINGLE + 1, F.lit(0))
    return (
        items.select("words", slack.alias("slack"), F.explode(F.slice(F.array_sort(runs), 1, missing + 1)).alias("run"))
        .withColumn("shift", F.explode(F.sequence(-F.col("slack"), F.col("slack"))))
        .select(_shingle(F.col("words"), F.col("run.at")).alias("hash"), F.size("words").alias("n_words"),
                (F.col("run.at") + F.col("shift")).alias("offset"))
        .distinct()
    )


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Items found in documents: (doc_id, item_id, similarity, first_word, n_words), the best place of each.

    An item is found where a run of as many words has a multiset Jaccard similarity of 0.8 or more with it,
    over shingles of five words; case, white space and punctuation do not count.  Whole texts are searched.
    Items of fewer than five words identify nothing and are never found; null texts count as empty.
    Rows that repeat an id are reported once.  With no documents or no items there are no rows.
    """
    items = materialize(items.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
                        .where(F.size("words") >= SHINGLE))
    words = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("words"))
    places = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.size("words") - F.col("n_words")))
    found = (
        words.select("doc_id", "words", F.explode(places).alias("at"))
        .withColumn("hash", _shingle(F.col("words"), F.col("at")))
        .join(small_side(_anchors(items)), "hash")
        .select("doc_id", "n_words", start.alias("first_word"), F.slice("words", start + 1, F.col("n_words")).alias("words"))
        .dropDuplicates(["doc_id", "n_words", "first_word"])
    )
    windows = _with_shingles(found, "shingles").select(
        "doc_id", "n_words", "first_word", "shingles", _fingerprint(F.col("shingles")).alias("print"))
    flips = F.array(*[F.lit(flip).cast("long") for flip in [0, *(1 << j for j in range(8))]])
    near = F.flatten(F.transform(_blocks(F.col("item_print")), lambda b: F.transform(flips, lambda f: b.bitwiseXOR(f))))
    index = (
        _with_shingles(items.withColumn("n_words", F.size("words")), "item_shingles")
        .withColumn("item_print", _fingerprint(F.col("item_shingles")))
        .select("item_id", "n_words", "item_shingles", "item_print", F.explode(near).alias("block"))
    )
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    first = F.array_position(F.transform(_blocks(apart), lambda b: F.bit_count(b.bitwiseAND(F.lit(255))) <= 1), True)
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    return (
        materialize(windows)
        .withColumn("block", F.explode(_blocks(F.col("print"))))
        .join(small_side(index), ["n_words", "block"])
        .where((F.bit_count(apart) <= RADIUS) & (first == F.floor(F.col("block") / 256) + 1))
        .withColumn("similarity", shared / (F.size("shingles") + F.size("item_shingles") - shared))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("from"), "n_words")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.from")).alias("first_word"), "best.n_words")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
