"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if

from jamcast.storage.scratch import Workspace, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges (``node``, ``parent``) with ``parent < node``.

    The root is the smallest node in a component and has no output row of its own. Nodes may be of any
    orderable type.

    Each iteration redirects a node's edge from its smallest parent to that parent's smallest parent
    (pointer jumping), which halves long chains, and moves its other edges to the parents. The edge
    count never grows. The edges of a high-degree node are never collected in one task: minima are
    partially aggregated, and adaptive query execution splits skewed joins.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = edges.select("node", "parent")
        while True:
            min_parents = checkpoint_with_metrics(
                edges.groupBy("node").agg(F.min("parent").alias("root"))
            ).frame
            joined_edges = edges.join(min_parents.toDF("node", "near"), "node").join(
                min_parents.toDF("parent", "beyond"), "parent", "left"
            )
            updated_edges = joined_edges.withColumn(
                "far", coalesce("beyond", "parent")
            ).selectExpr(
                "if(parent = near, node, greatest(near, far)) AS node",
                "least(near, far) AS parent",
                "near != far AS changed",
            )
            # Materialising the table also resets the planner's size estimates, which every join multiplies.
            staged = workspace.stage(
                updated_edges.where("node != parent").distinct(),
                changes=count_if("changed"),
            )
            if not staged.figures["changes"]:
                return min_parents
            edges = staged.frame.drop("changed")
