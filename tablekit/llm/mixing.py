"""Mix sources to target weights: each document is repeated a Poisson number of times, then all are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import table
from tablekit.session import materialize

#: A Poisson mean above this is split into equal parts that are drawn one by one and add up.
PART_MEAN = 16.0
#: Counts listed per part; at a mean of 16 a larger count has a chance below 1e-25.
PART_COUNTS = 80


def poisson_steps(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events for a Poisson variable with this mean."""
    start = F.exp(-mean)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PART_COUNTS)),
        F.struct(start.alias("chance"), F.array(start).alias("steps")),
        lambda s, k: F.struct(
            (s["chance"] * mean / k).alias("chance"),
            F.concat(s["steps"], F.array(F.element_at(s["steps"], -1) + s["chance"] * mean / k)).alias("steps"),
        ),
        lambda s: s["steps"],
    )


def uniform(*parts: Column) -> Column:
    """A number between 0 and 1 that depends on nothing but ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                id_col: str = "doc_id", size: float = 1.0, seed: int = 20) -> DataFrame:
    """Repeat or thin out documents so that each source has its target share of the rows, in random order.

    ``weights`` maps sources to shares of any sum; a source it lacks gets no rows.  Without it all sources
    weigh the same, and rows without a source form one of their own.  The result has ``size`` times the
    input's rows on average: a document of a source with weight share w and n of N rows is repeated
    Poisson(size * w * N / n) times.  The count inverts the Poisson distribution at a hash of seed and id,
    so a rerun after a lost executor gives the same rows, and rows that share an id are repeated alike.

    The columns of ``docs`` stay as they are, and ``copy_no`` (from 1, different for each copy of a
    document) is added; a column of that name in ``docs`` is replaced.  An empty table gives no rows.
    """
    group = F.col(source_col).cast("string")
    counts = materialize(docs.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("groups")).first()
    if weights is None:
        share = F.lit(1.0 / max(total["groups"], 1))
    else:
        listed = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, w / sum(weights.values()))])
        share = F.coalesce(F.get(F.filter(F.map_entries(listed), lambda e: e["key"] == F.col("group")), F.lit(0))["value"],
                           F.lit(0.0))
    mean = share * size * total["rows"] / F.col("rows")
    rates = (
        counts.select("group", mean.alias("mean"))
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("mean") / PART_MEAN)).cast("int"))
        .select("group", "parts", poisson_steps(F.col("mean") / F.col("parts")).alias("steps"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy_no"]).alias("row"),
                       group.alias("own_group"), F.col(id_col).alias("id"))
    drawn = (
        rows.join(materialize(rates), F.col("own_group").eqNullSafe(F.col("group")))
        .withColumn("part", F.explode(F.sequence(F.lit(1), F.col("parts"))))
        .withColumn("draw", uniform(F.lit(seed), F.col("id"), F.col("part")))
        .withColumn("count", F.size(F.filter("steps", lambda s: s <= F.col("draw"))))
        .where("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .select("row", ((F.col("part") - 1) * (PART_COUNTS + 1) + F.col("copy")).alias("copy_no"),
                F.xxhash64(F.lit(seed + 1), "id", "part", "copy").alias("place"))
    )
    return drawn.repartition("place").sortWithinPartitions("place").select("row.*", "copy_no")


def balanced_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that every source has the same expected number of rows."""
    return mix_sources(table(spark, data_dir, "documents"))
