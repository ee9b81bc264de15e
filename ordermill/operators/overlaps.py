"""Exact co-occurrence counts for product pairs. A basket is any set of products with an id.

Pairs are enumerated directly only for baskets of bounded width. Wider baskets use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): a pair that shares ``t`` baskets still shares one after each
product's ``t - 1`` widest baskets are deferred. Deferred memberships are never exploded, only probed for
candidate pairs found elsewhere, which avoids quadratic cost for a basket that holds the whole catalogue.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import top_per_key
from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.operators.ordered import (
    with_range_blocks,
    with_preceding_aggregates,
    with_rank,
)
from ordermill.session import materialize

WIDE_BASKET_THRESHOLD = 500
PAIR_KEY = ("product_a", "product_b")

_MEMBER_KEY = ["basket_id", "product_id"]


def build_order_baskets(orders: DataFrame, *columns: str) -> DataFrame:
    """Materialize one basket per order, with its ``basket_id`` and sorted, distinct ``product_ids``."""
    return materialize(
        orders.selectExpr(
            "order_id AS basket_id", "sort_array(product_ids) AS product_ids", *columns
        )
    )


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each product."""
    products = baskets.selectExpr("explode(product_ids) AS product_id")
    return products.groupBy("product_id").agg(F.count("*").alias("baskets"))


def with_basket_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b`` from the materialized output of ``count_baskets_per_product``."""
    for side in "ab":
        pairs = pairs.join(
            counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    return pairs


def explode_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each bounded, sorted ``product_ids`` array into pairs, keeping the other columns."""
    return (
        baskets.selectExpr("*", "posexplode(product_ids) AS (position, product_b)")
        .selectExpr("*", "explode(slice(product_ids, 1, position)) AS product_a")
        .drop("product_ids", "position")
    )


def explode_pairs_distributed(
    baskets: DataFrame, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Like ``explode_pairs``, but for arrays of any length: wide baskets are sliced and repartitioned across tasks."""
    slices = baskets.filter(f"size(product_ids) > {wide}").selectExpr(
        "*", f"explode(sequence(0, size(product_ids) - 1, {wide})) AS strip"
    )
    slices = slices.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism, *slices.columns
    )
    return explode_pairs(baskets.filter(f"size(product_ids) <= {wide}")).unionByName(
        slices.selectExpr(
            "*",
            f"posexplode(slice(product_ids, strip + 1, {wide})) AS (position, product_b)",
        )
        .selectExpr(
            "*", "explode(slice(product_ids, 1, strip + position)) AS product_a"
        )
        .drop("product_ids", "position", "strip")
    )


def count_shared_baskets(
    baskets: DataFrame, min_shared: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs (``product_a`` < ``product_b``) whose ``shared`` basket count is at least ``min_shared``."""
    pairs = explode_pairs(baskets.filter(f"size(product_ids) <= {wide}")).select(
        *PAIR_KEY
    )
    wide_members = baskets.filter(f"size(product_ids) > {wide}").selectExpr(
        "basket_id", "size(product_ids) AS width", "explode(product_ids) AS product_id"
    )
    if wide_members.isEmpty():
        return _count_pairs(pairs).filter(f"shared >= {min_shared}")

    wide_members = materialize_lookup_table(wide_members)
    deferred = materialize_lookup_table(
        top_per_key(
            wide_members,
            ["product_id"],
            _order_by_width_desc(),
            min_shared - 1,
            "place",
        )
    )
    pairs = pairs.unionByName(
        _generate_tiled_pairs(
            wide_members.join(deferred, _MEMBER_KEY, "left_anti"), wide
        )
    )
    return _add_deferred_counts(
        materialize(_count_pairs(pairs)), deferred, wide_members
    ).filter(f"shared >= {min_shared}")


def find_similar_pairs(
    members: DataFrame,
    min_similarity: float,
    min_baskets: int = 1,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all product pairs whose baskets have a Jaccard ``similarity`` of at least ``min_similarity``.

    ``members`` must hold materialized, distinct ``(basket_id, product_id)`` rows. A product in n baskets must
    share at least ``ceil(min_similarity * n)`` with any match, so one fewer than that are deferred, widest first.
    A length filter drops pairs during generation, and candidates that cannot reach the threshold even with
    all deferred baskets are pruned before the exact count.
    """
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )

    def basket_count(product: str) -> str:
        return f"shiftright({product}, 32)"

    def deferred_count(product: str) -> str:
        return f"({basket_count(product)} * {numerator} - 1) DIV {denominator}"

    # Encode each product id as an integer with its basket count in the upper 32 bits.
    counts = (
        members.groupBy(F.col("product_id").alias("name"))
        .count()
        .filter(F.col("count") >= min_baskets)
    )
    numbered = with_rank(counts, ["name"], "serial")
    codes = materialize_lookup_table(
        numbered.selectExpr("name", "shiftleft(count, 32) + serial AS code")
    )
    encoded = members.join(codes, members.product_id == codes["name"]).selectExpr(
        "basket_id", "code AS product_id"
    )
    encoded = materialize(
        join_per_key(
            encoded,
            encoded.groupBy("basket_id").agg(F.count("*").alias("width")),
            ["basket_id"],
        )
    )
    blocks = with_range_blocks(encoded, ["product_id", *_order_by_width_desc()])
    ranked = materialize(
        with_preceding_aggregates(
            blocks, ["product_id"], _order_by_width_desc(), sums={"wider": F.lit(1)}
        )
    )
    is_deferred = F.expr(f"wider < {deferred_count('product_id')}")
    deferred = ranked.filter(is_deferred)
    prefixes = ranked.filter(~is_deferred)

    count_sum = f"({basket_count('product_a')} + {basket_count('product_b')})"
    pairs = _generate_tiled_pairs(prefixes, wide).filter(
        f"{basket_count('product_a')} * {denominator} >= {basket_count('product_b')} * {numerator}"
    )
    # Both products sort their baskets the same way, so all uncounted baskets were deferred for the same product.
    candidates = _count_pairs(pairs).filter(
        f"(shared + {deferred_count('product_b')}) * {numerator + denominator} >= {count_sum} * {numerator}"
    )
    return (
        _add_deferred_counts(materialize(candidates), deferred, ranked)
        .filter(f"shared * {numerator + denominator} >= {count_sum} * {numerator}")
        .join(codes.toDF("one", "product_a"), "product_a")
        .join(codes.toDF("other", "product_b"), "product_b")
        .selectExpr(
            "least(one, other)",
            "greatest(one, other)",
            "shared",
            f"shared / ({count_sum} - shared)",
        )
        .toDF(*PAIR_KEY, "shared", "similarity")
    )


def _order_by_width_desc() -> list[Column | str]:
    return [F.desc("width"), "basket_id"]


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("shared"))


def _add_deferred_counts(
    candidates: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Add to each candidate's count the baskets that were deferred for either product and contain the other."""
    deferred_matches = (
        candidates.selectExpr(
            *PAIR_KEY,
            "stack(2, product_a, product_b, product_b, product_a) AS (owner, product_id)",
        )
        .join(deferred.selectExpr("product_id AS owner", "basket_id"), "owner")
        .join(members, _MEMBER_KEY, "left_semi")
        .select(*PAIR_KEY, "basket_id", F.lit(1).alias("shared"))
        .distinct()
    )
    return (
        candidates.unionByName(deferred_matches.drop("basket_id"))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("shared").alias("shared"))
    )


def _generate_tiled_pairs(members: DataFrame, wide: int) -> DataFrame:
    """Generate the product pairs in each basket, splitting wide baskets into tiles distributed across tasks."""
    chunks = (
        members.withColumn(
            "chunk", F.expr(f"pmod(hash(product_id), ceil(width / {wide}))")
        )
        .groupBy("basket_id", "chunk")
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )
    tiles = (
        chunks.filter("chunk > 0")
        .selectExpr(
            "basket_id",
            "product_ids AS others",
            "explode(sequence(0, chunk - 1)) AS chunk",
        )
        .join(chunks, ["basket_id", "chunk"])
        .repartition(
            members.sparkSession.sparkContext.defaultParallelism,
            "product_ids",
            "others",
        )
    )
    cross_chunk_pairs = (
        tiles.selectExpr("others", "explode(product_ids) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS product_a", "greatest(one, other) AS product_b"
        )
    )
    return explode_pairs(chunks).select(*PAIR_KEY).union(cross_chunk_pairs)
