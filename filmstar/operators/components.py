"""Connected components using alternating small-star and large-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each operation relinks
every node's neighbours to their minimum, until each component is a star rooted at its minimum
node. The number of operations grows logarithmically, not linearly, with the graph's diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys, skew_join
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import hot_key_threshold, coalesce_for_row_count

# Number of small-star/large-star passes between convergence checks on a small graph.
_FUSED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list; a component's id is its minimum node.

    These root nodes are omitted from the output, so callers can treat them like isolated nodes.
    """
    src, dst = edges.columns
    canonical_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS peer"
    )
    links, metrics = materialize_measured(canonical_edges.distinct(), size=F.count("*"))
    pruned_leaves: list[DataFrame] = []
    skew_threshold = hot_key_threshold(edges.sparkSession)
    while True:
        run_pass = (
            _run_skew_aware_pass
            if metrics["size"] > skew_threshold
            else _run_fused_passes
        )
        links, metrics = materialize_measured(
            run_pass(coalesce_for_row_count(links, metrics["size"])),
            size=F.count("*"),
            unsettled=F.expr("count_if(node IS NULL)"),
        )
        if not metrics["unsettled"]:
            break
        if metrics["size"] > skew_threshold:
            # Most nodes quickly become leaves of a hub. Prune them from the remaining passes.
            flagged_links, metrics = materialize_measured(
                _with_leaf_flag(links), size=F.expr("count_if(NOT is_leaf)")
            )
            pruned_leaves.append(flagged_links.filter("is_leaf").drop("is_leaf"))
            links = flagged_links.filter("NOT is_leaf").drop("is_leaf")
    for leaves in reversed(pruned_leaves):
        leaves_with_root = skew_join(leaves, links.toDF("peer", "root"), "peer", "left")
        links = materialize(
            links.union(leaves_with_root.selectExpr("node", "coalesce(root, peer)"))
        )
    return links.toDF("node", "component")


def _run_skew_aware_pass(links: DataFrame) -> DataFrame:
    """Run small-star then large-star, detecting hot keys before each since both create new ones."""
    neighbours = _symmetrize_edges(
        materialize(_small_star(links, HotKeys.find(links, "node")))
    )
    return _large_star(neighbours, HotKeys.find(neighbours, "node"))


def _run_fused_passes(links: DataFrame) -> DataFrame:
    """Run several passes in a single query plan, for a graph too small to have hot keys."""
    no_hot_nodes = HotKeys(("node",))
    for _ in range(_FUSED_PASSES):
        links = _large_star(
            _symmetrize_edges(_small_star(links, no_hot_nodes)), no_hot_nodes
        )
    return links


def _with_leaf_flag(links: DataFrame) -> DataFrame:
    """Add an ``is_leaf`` column that is true when the edge's larger endpoint has degree 1."""
    neighbours = _symmetrize_edges(links.filter("node IS NOT NULL"))
    with_degree = HotKeys.find(neighbours, "node").with_totals(
        neighbours, degree=F.count("*")
    )
    return with_degree.filter("node > peer").selectExpr(
        "node", "peer", "degree = 1 AS is_leaf"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _small_star(links: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        hot_nodes.with_totals(links.filter("node IS NOT NULL"), least=F.min("peer"))
        .selectExpr("IF(peer = least, node, peer) AS node", "least AS peer")
        .distinct()
    )


def _large_star(neighbours: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours.

    Emit an all-null sentinel row unless the input had already converged to a set of stars, where
    any node with a smaller neighbour has no other neighbours.
    """
    relinked_edge = (
        "IF(peer > node, struct(peer AS node, least(node, least) AS peer), NULL)"
    )
    unconverged_sentinel = (
        "IF(least < node AND peer != least, struct(NULL AS node, NULL AS peer), NULL)"
    )
    return (
        hot_nodes.with_totals(neighbours, least=F.min("peer"))
        .selectExpr(f"explode(array({relinked_edge}, {unconverged_sentinel})) AS link")
        .filter("link IS NOT NULL")
        .select("link.*")
        .distinct()
    )
