"""User-user collaborative filtering on a sparse (user, item) edge table.

The similarity of two users is the number of items both touched.  A join on the items would give every pair of
users of a popular item.  The best ``k`` neighbours are found without it, and exactly:

1. Of each item only the ``k + 1`` users that win ties are candidates for its other users.  No one else can be
   among the best through that item alone.
2. The ``k``-th best of these candidates is a bound that any further neighbour has to beat.
3. Items are put in one order, the rarest first.  Two users whose first common item leaves n items after it
   share at most n + 1, so users are only paired on items that leave enough for either to beat the bound.

Users are numbered in the order that decides ties, so a smaller number is the better neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.relational import add_sequence
from tablekit.session import materialize


def user_rows(edges: DataFrame, user: str, item: str, activity: DataFrame) -> DataFrame:
    """One row per user: its number ``_n`` by activity (ties by id), and its distinct items, the rarest first."""
    found = edges.select(user, item).distinct()
    rarity = found.groupBy(item).agg(F.count(F.lit(1)).alias("_users"))
    items = found.join(rarity, item).groupBy(user).agg(F.array_sort(F.collect_list(F.struct("_users", item))).alias("_items"))
    rows = items.select(user, F.col(f"_items.{item}").alias("items")).join(activity, user).withColumn("_less", -F.col("_activity"))
    return materialize(add_sequence(rows, ["_less", user], name="_n").drop("_less"))


def _uses(rows: DataFrame, name: str) -> DataFrame:
    """One row per user and item; ``<name>_most`` is the most items shared with anyone whose first common item this is."""
    return rows.select(F.col("_n").alias(name), F.size("items").alias("_size"), F.posexplode("items").alias("_at", "item")).select(
        name, "item", (F.col("_size") - F.col("_at")).alias(f"{name}_most"))


def _tier(value: Column) -> Column:
    """The number's length in binary: all of a range are found by joining on a few of these."""
    return F.length(F.bin(value))


def shared_items(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """(u, v, similarity) for pairs of user numbers."""
    mine, theirs = (rows.select(F.col("_n").alias(n), F.col("items").alias(f"{n}_items")) for n in "uv")
    return pairs.join(theirs, "v").join(mine, "u").select("u", "v", F.size(F.array_intersect("u_items", "v_items")).alias("similarity"))


def _ranked(scored: DataFrame) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy(F.desc("similarity"), "v")))


def first_pairs(rows: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Each target with the users that win ties among the users of its items."""
    best = _uses(rows, "v").withColumn("_r", F.row_number().over(Window.partitionBy("item").orderBy("v"))).where(F.col("_r") <= k + 1)
    return _uses(targets, "u").join(best, "item").where("u != v").select("u", "v").distinct()


def further_pairs(rows: DataFrame, targets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Pairs that may beat the bound of their target: ``least`` items shared with user ``last``.

    Either both have enough items left to share more than that, or to share as many and win the tie.
    """
    mine, theirs = _uses(targets, "u").join(bounds, "u"), _uses(rows, "v")
    above = mine.where("u_most > least").withColumn("tier", _tier(F.col("least") + 1)).join(
        theirs.withColumn("tier", F.explode(F.sequence(F.lit(1), _tier(F.col("v_most"))))), ["item", "tier"]).where("v_most > least")
    # Pairs that share a single item are all among the first ones.
    equal = mine.where("u_most >= least AND least > 1").withColumn("tier", F.explode(F.sequence(F.lit(1), _tier(F.col("last"))))).join(
        theirs.withColumn("tier", _tier(F.col("v"))), ["item", "tier"]).where("v_most >= least AND v < last")
    return above.select("u", "v").unionByName(equal.select("u", "v")).where("u != v").distinct()


def nearest(rows: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """(u, v, similarity, rank): the best ``k`` neighbours ``v`` of every user in ``targets``, as numbers."""
    first = materialize(_ranked(shared_items(first_pairs(rows, targets, k), rows)).where(F.col("rank") <= k))
    bounds = first.where(F.col("rank") == k).select("u", F.col("similarity").alias("least"), F.col("v").alias("last"))
    further = shared_items(further_pairs(rows, targets, bounds), rows)
    return _ranked(first.drop("rank").unionByName(further).distinct()).where(F.col("rank") <= k)


def top_neighbours(rows: DataFrame, user: str, k: int) -> DataFrame:
    """The best ``k`` neighbours of every user in ``rows`` (see :func:`user_rows`), ranked from 1.

    Order: similarity, then the neighbour's activity, then its id.  Only users with a common item are neighbours.
    """
    return nearest(rows, rows, k).join(rows.select(F.col("_n").alias("u"), F.col(user).alias("user")), "u").join(
        rows.select(F.col("_n").alias("v"), F.col(user).alias("neighbor"), F.col("_activity").alias("neighbor_reads")), "v").select(
        "user", "neighbor", F.col("similarity").cast("long").alias("similarity"), "neighbor_reads", "rank")


def best_unseen(pairs: DataFrame, rows: DataFrame, m: int) -> DataFrame:
    """(u, found): the ``m`` best items that ``u`` lacks and a paired ``v`` has, by the best such ``v``, then by item.

    An item among them is also among the first ``m`` that its best neighbour offers, so no more are taken from each.
    """
    mine, theirs = (rows.select(F.col("_n").alias(n), F.col("items").alias(f"{n}_items")) for n in "uv")
    offers = pairs.join(theirs, "v").join(mine, "u").select(
        "u", F.struct((-F.size(F.array_intersect("u_items", "v_items"))).alias("less"), "v").alias("by"),
        F.explode(F.slice(F.array_except(F.array_sort("v_items"), "u_items"), 1, m)).alias("item")).where("by.less < 0")
    best = offers.groupBy("u", "item").agg(F.min("by").alias("by"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy("by", "item"))).where(F.col("rank") <= m)
    return ranked.groupBy("u").agg(F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("found"))


def pairs_by_missing(rows: DataFrame, targets: DataFrame, items: int) -> DataFrame:
    """Pairs that hold the best neighbour for each item that a target lacks, for targets that lack few of all ``items``.

    Such a target shares all but its missing items with anyone.  So the best neighbour for an item has nearly as many
    items as the item's widest user: fewer by less than the target lacks.
    """
    missing = targets.select(F.col("_n").alias("u"), F.array_except(F.sequence(F.lit(1), F.lit(items)), "items").alias("_missing")).select(
        "u", F.size("_missing").alias("_lacks"), F.explode("_missing").alias("item"))
    uses = rows.select(F.col("_n").alias("v"), F.size("items").alias("_size"), F.explode("items").alias("item"))
    widest = uses.groupBy("item").agg(F.max("_size").alias("_widest"))
    return missing.join(widest, "item").join(uses, "item").where("_size > _widest - _lacks").select("u", "v").distinct()


def recommend(rows: DataFrame, edges: DataFrame, user: str, item: str, popularity: DataFrame, m: int = 10,
              first_depth: int = 1) -> DataFrame:
    """``m`` unseen items per user: the best neighbour's first, then by popularity, then by id.

    Users with the same items get the same recommendations, and as neighbours only the first of them counts.  So
    each distinct set of items is handled once, and its result is given to all its users.

    A set is settled when it has ``m`` items or when every neighbour was used.  The rest go to the next round with
    ten times the neighbours, so the result is the same as ranking every neighbour.  Sets that lack few items would
    need nearly all neighbours; theirs are found from the missing items.
    """
    known = popularity.join(edges.select(item).distinct(), item, "left_semi").withColumn("_less", -F.col("_popularity"))
    places = materialize(add_sequence(known, ["_less", item], name="_place").select(item, F.col("_place").cast("int").alias("_place")))
    kinds = materialize(rows.groupBy("items").agg(F.min("_n").alias("_n")))
    sets = materialize(
        kinds.select("_n", F.posexplode("items").alias("_at", item)).join(places, item).groupBy("_n")
        .agg(F.array_sort(F.collect_list(F.struct("_at", "_place"))).alias("_items")).select("_n", F.col("_items._place").alias("items")))
    items = places.count()
    lacks_few = F.size("items") > items - 5 * m
    depth, pending, settled = first_depth, sets, None
    while True:
        pairs = materialize(nearest(sets, pending, depth))
        found = materialize(best_unseen(pairs, sets, m))
        short = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("_used")).join(found, "u", "left").where(
            (F.col("_used") == depth) & (F.coalesce(F.size("found"), F.lit(0)) < m))
        pending = materialize(sets.join(short.select(F.col("u").alias("_n")), "_n", "left_semi"))
        done = found.join(pending.select(F.col("_n").alias("u")), "u", "left_anti")
        settled = done if settled is None else settled.unionByName(done)
        if depth == first_depth:
            settled = settled.unionByName(best_unseen(pairs_by_missing(sets, pending.where(lacks_few), items), sets, m))
            pending = pending.where(~lacks_few)
        if pending.isEmpty():
            break
        depth *= 10
    of_users = rows.select(user, "items").join(kinds, "items").select(user, F.col("_n").alias("u"))
    return of_users.join(settled, "u").select(user, F.inline("found")).withColumnRenamed("item", "_place").join(places, "_place").select(
        user, item, "rank")
