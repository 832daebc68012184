"""Exact frequent pair mining: find members that co-occur in at least a given number of baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.runtime import materialize, materialize_with_metrics

TILE_SIZE = 64

_PAIR_COLUMNS = ["member_a", "member_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_cols: Sequence[str],
    member_col: str,
    min_support: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs that co-occur in at least `min_support` baskets. `df` must have one row per basket and member.

    Members below the minimum support are dropped first. Large baskets are then prefix-filtered (Chaudhuri,
    Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006): the smallest
    basket that a frequent pair shares cannot be among either member's `min_support` - 1 largest. Those baskets
    are skipped when generating that member's candidate pairs and only probed for candidates found elsewhere,
    so an oversized basket requires lookups instead of a quadratic self-join.

    Returns:
        `member_a` < `member_b`, `baskets_both`, `baskets_a`, `baskets_b` and `lift`.
    """
    df = materialize(df.select(*basket_cols, F.col(member_col).alias("member")))
    sizes = df.groupBy(*basket_cols).agg(F.count("*").alias("size"))
    baskets, metrics = materialize_with_metrics(
        sizes.withColumn("basket", F.monotonically_increasing_id()),
        largest=F.max("size"),
    )
    frequent_members = (
        df.groupBy("member")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    members = materialize(
        lookup_join(df, frequent_members, ["member"])
        .join(baskets.filter(F.col("size") > 1), list(basket_cols))
        .select("basket", "size", "member", "support")
    )

    if (metrics["largest"] or 0) <= tile_size:
        pairs = _count_in_tiles(members, tile_size)
    else:
        size_window = Window.partitionBy("member").orderBy(F.desc("size"), "basket")
        skipped = materialize(
            members.filter(F.col("size") > tile_size)
            .withColumn("place", F.row_number().over(size_window))
            .filter(F.col("place") < min_support)
            .select("basket", "member")
        )
        candidates = _count_in_tiles(
            members.join(skipped, ["basket", "member"], "left_anti"), tile_size
        )
        pairs = _add_skipped_baskets(materialize(candidates), skipped, members)

    support = F.col("baskets_both")
    lift = (
        support.cast("double")
        * metrics["n_rows"]
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.filter(support >= min_support).select(
        *_PAIR_COLUMNS, support, "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_in_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Count shared baskets per pair by hashing each basket into tiles and self-joining on each pair of tiles."""
    n_tiles = F.ceil(F.col("size") / tile_size)
    tile = F.pmod(F.xxhash64("member"), n_tiles)
    entry = F.struct("member", "support")
    left = members.select(
        "basket",
        entry.alias("one"),
        tile.alias("low"),
        F.explode(F.sequence(tile, n_tiles - 1)).alias("high"),
    )
    right = members.select(
        "basket",
        entry.alias("other"),
        tile.alias("high"),
        F.explode(F.sequence(F.lit(0), tile)).alias("low"),
    )
    entry_a = F.least("one", "other")
    entry_b = F.greatest("one", "other")
    return (
        left.join(right.hint("merge"), ["basket", "low", "high"])
        .filter(
            (F.col("low") < F.col("high"))
            | (F.col("one.member") < F.col("other.member"))
        )
        .groupBy(
            entry_a["member"].alias("member_a"),
            entry_b["member"].alias("member_b"),
            entry_a["support"].alias("baskets_a"),
            entry_b["support"].alias("baskets_b"),
        )
        .agg(F.count("*").alias("baskets_both"))
    )


def _add_skipped_baskets(
    candidates: DataFrame, skipped: DataFrame, members: DataFrame
) -> DataFrame:
    """Add co-occurrences from the baskets skipped by the prefix filter to each candidate pair's count."""
    skipped_by_member = materialize(
        skipped.groupBy("member").agg(F.collect_list("basket").alias("skipped"))
    )
    pairs = candidates.select(*_PAIR_COLUMNS)
    for side in "ab":
        pairs = pairs.join(
            skipped_by_member.toDF(f"member_{side}", f"skipped_{side}"),
            f"member_{side}",
            "left",
        )

    skipped_a, skipped_b = (F.coalesce(f"skipped_{side}", F.array()) for side in "ab")
    probe_member = F.when(
        F.array_contains(skipped_a, F.col("basket")), F.col("member_b")
    ).otherwise(F.col("member_a"))
    matches = (
        pairs.withColumn("basket", F.explode(F.array_union(skipped_a, skipped_b)))
        .select(*_PAIR_COLUMNS, "basket", probe_member.alias("member"))
        .join(members, ["basket", "member"], "left_semi")
        .select(*_PAIR_COLUMNS, F.lit(1).alias("baskets_both"))
    )
    counts = (
        F.sum(name).alias(name) for name in ("baskets_both", "baskets_a", "baskets_b")
    )
    return union_all(candidates, matches).groupBy(*_PAIR_COLUMNS).agg(*counts)
