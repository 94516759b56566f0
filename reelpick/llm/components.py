"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelpick.llm.scratch import ScratchStorage
from reelpick.operators.skew import join_skewed_with_aggregate


def assign_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str, scratch: ScratchStorage
) -> DataFrame:
    """Add `component` and `component_id`, the component's minimum `value_col`. Rows must be unique by `node`."""
    labelled_df = nodes_df.join(connected_components(edges_df, scratch), "node", "left")
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min(value_col).alias("component_id")
    )
    return join_skewed_with_aggregate(labelled_df, component_ids_df, "component")


def connected_components(
    edges_df: DataFrame, scratch: ScratchStorage, iteration: int = 0
) -> DataFrame:
    """Return (node, component) for persisted (node, other) edges, labelling each component with an arbitrary member.

    In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This
    shrinks even a path by a constant factor and needs only a minimum per node, which is pre-aggregated map-side.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(iteration))

    lower_hash_node = when(
        hash_node("node") < hash_node("other"), col("node")
    ).otherwise(col("other"))
    candidates_df = edges_df.select(
        lower_hash_node.alias("offer"), explode(array("node", "other")).alias("node")
    )
    labels_df = scratch.table(
        candidates_df.groupBy("node").agg(
            min_by("offer", hash_node("offer")).alias("component")
        )
    )

    partly_relabelled_df = edges_df.join(labels_df, "node").select(
        col("other").alias("node"), col("component").alias("other")
    )
    relabelled_df = partly_relabelled_df.join(labels_df, "node").filter(
        col("component") != col("other")
    )
    endpoints = least("component", "other").alias("node"), greatest(
        "component", "other"
    ).alias("other")
    if not (
        contracted_df := scratch.table(relabelled_df.select(*endpoints).distinct())
    ).count():
        return labels_df
    final_labels_df = connected_components(contracted_df, scratch, iteration + 1).toDF(
        "component", "final"
    )
    final_component = coalesce("final", "component").alias("component")
    return scratch.table(
        labels_df.join(final_labels_df, "component", "left").select(
            "node", final_component
        )
    )
