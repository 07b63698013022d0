"""Parent-pointer hierarchies of any depth, which may contain cycles and missing parents.

The input has one row per `node` with its `parent`. Pointer jumping doubles the distance covered in
each iteration, so a chain of a million nodes takes twenty joins. Each iteration is materialized,
which keeps query plans short and limits recomputation after executor loss to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from recallyard.operators.joins import join_dimension
from recallyard.sources.scratch import materialize, materialize_measuring


def get_parent_links(nodes: DataFrame) -> DataFrame:
    """Return the direct parent links, i.e. the depth-1 rows of `build_ancestor_closure`."""
    return nodes.filter("parent != node").selectExpr(
        "node", "parent AS ancestor", "1L AS depth"
    )


def _join_next_hop(
    paths: DataFrame, pointer_column: str, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `paths` (alias `here`) to the `nodes` (alias `there`) referenced by `pointer_column`."""
    return paths.alias("here").join(
        nodes.alias("there"), expr(f"here.{pointer_column} = there.node"), how
    )


def build_ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Build the transitive closure of (`node`, `ancestor`) pairs, with the fewest hops as `depth`.

    Self-pairs are excluded. A parent missing from `nodes` counts as an ancestor and ends the path.
    """
    closure = frontier = materialize(get_parent_links(nodes))
    frontier_depth = 1
    while True:
        new_paths = (
            _join_next_hop(frontier, "ancestor", closure)
            .selectExpr(
                "here.node", "there.ancestor", "here.depth + there.depth AS depth"
            )
            .filter("ancestor != node")
            .join(closure, ["node", "ancestor"], "left_anti")
        )
        frontier_depth *= 2
        is_frontier = col("depth") == frontier_depth
        new_paths, metrics = materialize_measuring(
            new_paths, climbing=count_if(is_frontier)
        )
        closure = closure.unionByName(new_paths)
        frontier = new_paths.filter(is_frontier)
        if not metrics["climbing"]:
            return closure


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each `node` with its root as `top` and the distance to that root as `hops`.

    `dangling` is true if the root references a parent missing from `nodes`. All three columns are
    null if the path leads into a cycle.
    """
    nodes = materialize(nodes)
    paths = materialize(
        _join_next_hop(nodes, "parent", nodes, "left").selectExpr(
            "here.node",
            "coalesce(there.node, here.node) AS top",
            "if(there.node IS NULL, 0L, 1L) AS hops",
            "if(there.node IS NULL, here.parent IS NOT NULL, NULL) AS dangling",
        )
    )
    is_resolved = col("dangling").isNotNull()
    resolved = paths.filter(is_resolved)
    unresolved = paths.filter(~is_resolved)
    while True:
        extended = _join_next_hop(
            unresolved, "top", resolved.unionByName(unresolved)
        ).selectExpr(
            "here.node", "there.top", "here.hops + there.hops AS hops", "there.dangling"
        )
        extended, metrics = materialize_measuring(
            extended, rows=count("*"), arrived=count("dangling")
        )
        resolved = resolved.unionByName(extended.filter(is_resolved))
        unresolved = extended.filter(~is_resolved)
        # An acyclic path has nodes at every depth, so each iteration resolves some until none remain.
        if metrics["arrived"] in (0, metrics["rows"]):
            return resolved.unionByName(
                unresolved.select("node"), allowMissingColumns=True
            )


def _find_rootless_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose path never reaches a root.

    `least` is the minimum node on the path, and `ahead` is the node reached by pointer jumping.
    The values of `ahead` are exactly the nodes that lie on a cycle.
    """
    paths = nodes.selectExpr("node", "parent AS ahead", "node AS least")
    previous_count = None
    while True:
        extended = _join_next_hop(paths, "ahead", paths).selectExpr(
            "here.node",
            "there.ahead",
            "least(here.least, there.least) AS least",
            "here.ahead AS halfway",
            "there.least < here.least AS lowered",
        )
        paths, metrics = materialize_measuring(
            extended, rows=count("*"), lowered=count_if("lowered")
        )
        if metrics["rows"] in (0, previous_count) and not metrics["lowered"]:
            # The set of reached nodes keeps shrinking until every path has entered its cycle.
            (all_on_cycles,) = paths.selectExpr(
                "count(DISTINCT ahead) = count(DISTINCT halfway)"
            ).first()
            if all_on_cycles:
                return paths
        previous_count = metrics["rows"]


def find_cycles(nodes: DataFrame) -> DataFrame:
    """Return each `node` that lies on a cycle or leads into one, with its `parent`.

    `cycle_id` is the minimum node on the cycle, `cycle_length` is the number of nodes on it, and
    `hops_to_cycle` is the distance to the node where the path enters it.
    """
    nodes = materialize(nodes)
    rootless_paths = _find_rootless_nodes(nodes)
    cycle_nodes = rootless_paths.selectExpr("ahead AS node").distinct()
    cycle_members = materialize(
        rootless_paths.join(cycle_nodes, "node").selectExpr("node", "least AS cycle_id")
    )
    cycle_lengths = cycle_members.groupBy("cycle_id").agg(
        count("*").alias("cycle_length")
    )
    entry_nodes = join_dimension(
        cycle_members, cycle_lengths, ["cycle_id"]
    ).withColumnRenamed("node", "top")

    rootless_nodes = nodes.join(rootless_paths.select("node"), "node")
    acyclic_forest = rootless_nodes.join(cycle_members, "node", "left").selectExpr(
        "node", "if(cycle_id IS NULL, parent, NULL) AS parent"
    )
    return join_dimension(
        find_roots(acyclic_forest).join(nodes, "node"), entry_nodes, ["top"]
    ).selectExpr("node", "parent", "cycle_id", "cycle_length", "hops AS hops_to_cycle")
