"""Connected components and PageRank for undirected graphs, given as one ``(one, other)`` row per edge.

Intermediate results are materialized to shared storage, so losing an executor costs at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_per_key, materialize_lookup_table
from ordermill.session import materialize

_STEPS_BETWEEN_CHECKS = 6
_MAX_CHECKS = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which halve the length of a
    path in each iteration instead of traversing it one hop at a time.
    """
    links = edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        links = materialize(_small_star(materialize(_large_star(links))))
        if _is_star_forest(links):
            return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    return (
        join_per_key(links, min_neighbours, ["root"], "left")
        .selectExpr("node", "coalesce(lower, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = join_per_key(links, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a root has degree 1."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and PageRank ``score``, weighted by edge ``weight``.

    Iteration stops once every score is provably within the relative ``tolerance`` of its limit.
    """
    directed_edges = materialize(
        edges.selectExpr("stack(2, one, other, other, one) AS (node, target)", "weight")
    )
    nodes = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = materialize_lookup_table(
        nodes.withColumn("id", F.monotonically_increasing_id())
    )
    num_nodes, total_strength = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(strength), 1)"
    ).first()
    teleport = (1 - damping) / num_nodes
    # Iterate on numeric IDs instead of names. Zero-weight self-loops carry each node's state forward,
    # so each iteration references the previous one only once.
    directed_edges = materialize(
        directed_edges.join(nodes, "node")
        .join(nodes.selectExpr("node AS target", "id AS target_id"), "target")
        .select("id", "target_id", "weight")
        .union(nodes.selectExpr("id", "id", "0L"))
    )

    initial_guess = f"{teleport}D + {damping / total_strength}D * strength"
    scores = nodes.selectExpr(
        "id", "strength", f"{initial_guess} AS guess", "0D AS last_guess", "1D AS boost"
    )
    for _ in range(_MAX_CHECKS):
        for _ in range(_STEPS_BETWEEN_CHECKS):
            scores = _pagerank_step(directed_edges, scores, damping, teleport)
        scores = materialize(scores)
        if _has_converged(scores, damping, teleport, tolerance):
            return nodes.join(scores, "id").select("node", "neighbours", "score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _pagerank_step(
    directed_edges: DataFrame, scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Compute ``score`` from the current ``guess``, then extrapolate the next guess with weight ``boost``.

    The weights come from Chebyshev iteration (Golub and Varga, 1961), which needs about a third as many steps
    as power iteration. It applies because a random walk on an undirected graph has only real eigenvalues.
    """
    node_state_exprs = (
        f"max(if(id = target_id, {name}, NULL)) AS own_{name}"
        for name in ("strength", "guess", "last_guess", "boost")
    )
    return (
        join_per_key(directed_edges, scores, ["id"])
        .groupBy("target_id")
        .agg(
            F.expr(
                f"{teleport}D + {damping}D * sum(guess * weight / strength) AS score"
            ),
            *map(F.expr, node_state_exprs),
        )
        .selectExpr(
            "target_id AS id",
            "own_strength AS strength",
            "score",
            "own_last_guess + own_boost * (score - own_last_guess) AS guess",
            "own_guess AS last_guess",
            f"1 / (1 - {damping**2}D * if(own_boost = 1, 2, own_boost) / 4) AS boost",
        )
    )


def _has_converged(
    scores: DataFrame, damping: float, teleport: float, tolerance: float
) -> bool:
    """Check convergence using a residual-based error bound, splitting the tolerance evenly between two terms.

    Residuals within a fraction of the teleport term cause errors within that fraction of the score.
    Residuals proportional to node strength cause errors proportional to it, since the random walk preserves it.
    """
    excess_residual = (
        f"max((abs(score - last_guess) - {teleport * tolerance / 2}D) / strength)"
    )
    threshold = f"{(1 - damping) * tolerance / 2}D * min(score / strength)"
    return scores.selectExpr(f"({excess_residual} > {threshold}) IS NOT TRUE").first()[
        0
    ]
