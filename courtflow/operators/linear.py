"""Linear systems over the links of a graph, solved by conjugate gradients.

The graph stays a table of links.  A step is one join of the links with the
current direction and one aggregation by node; only a few sums per group reach the
driver.  Plain iteration, where every node takes the mean of its neighbours, needs
very many steps where few links hold two halves together; conjugate gradients need
no more steps than a group has nodes, and usually far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.session import checkpointed


def balance_links(links: DataFrame, loads: DataFrame, error: float = 5e-4) -> DataFrame:
    """(grp, node, value): values whose differences along the links carry the loads.

    For every node, the sum over its links of ``n`` times (its value minus the other
    node's) equals its load.  ``links`` (grp, node, other, n) has every link in both
    directions; the ``loads`` (grp, node, load) of linked nodes add up to 0.  Values
    are within ``error`` of the exact solution in which nodes linked with each other,
    directly or not, have mean 0.  Groups are solved side by side; there should be
    few of them, as each has its own step length.
    """
    degree = links.groupBy("grp", "node").agg(F.sum("n").alias("degree"))
    load = F.col("load").cast("double")
    state = checkpointed(
        loads.join(degree, ["grp", "node"]).select(
            "grp", "node", "degree", F.lit(0.0).alias("value"), load.alias("rest"), load.alias("way")
        )
    )
    sizes = state.groupBy("grp").agg(F.count("*").alias("nodes"), F.sum(F.col("rest") ** 2).alias("size")).collect()
    # Half a graph of n nodes always pulls on the other half with at least 4 / n^2 per unit of value, so a
    # rest this small leaves no larger error; doubles resolve no less than a share of 1e-13.
    enough = {r.grp: max((error * 4 / r.nodes**2) ** 2, r["size"] * 1e-26) for r in sizes}
    for _ in range(2 * max((r.nodes for r in sizes), default=0) + 10):
        others = state.select("grp", F.col("node").alias("other"), "way")
        pulled = links.join(others, ["grp", "other"]).groupBy("grp", "node").agg(F.sum(F.col("n") * F.col("way")).alias("pulled"))
        moved = state.join(pulled, ["grp", "node"]).withColumn("pull", F.col("degree") * F.col("way") - F.col("pulled"))
        moved = checkpointed(moved.drop("pulled"))
        product = lambda a, b: F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
        sums = moved.groupBy("grp").agg(
            product("rest", "rest"), product("way", "pull"), product("rest", "pull"), product("pull", "pull")
        ).collect()
        step, turn = {}, {}
        for r in sums:
            if r.rest_rest > enough[r.grp] and r.way_pull > 0:
                a = r.rest_rest / r.way_pull
                step[r.grp] = a
                turn[r.grp] = max(0.0, 1 - 2 * a * r.rest_pull / r.rest_rest + a * a * r.pull_pull / r.rest_rest)
        if not step:
            break
        a, b = _by_group(step), _by_group(turn)
        rest = F.col("rest") - a * F.col("pull")
        state = moved.select(
            "grp", "node", "degree", (F.col("value") + a * F.col("way")).alias("value"), rest.alias("rest"), (rest + b * F.col("way")).alias("way")
        )
    return state.select("grp", "node", "value")


def _by_group(values: dict) -> Column:
    """The value of a row's group; 0 for groups that are done."""
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.col("grp")), F.lit(0.0))
