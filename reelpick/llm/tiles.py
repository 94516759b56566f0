"""Co-locate all nodes that share a hash bucket, in bounded-size tasks and without materializing a row per pair.

1. Every node is assigned a *leader*, the most central node it shares a bucket with. The caller compares the two,
   which is linear work, and marks the followers that are close to their leader. These form its cluster (`circle`).
2. The nodes are split into partitions (`part`) of bounded weight, keeping the followers of a leader together.
3. A *tile* compares two partitions. A node is only sent to tiles where it shares a bucket with a node outside its
   cluster, so a cluster of any size adds no further cost, and no pair appears in two tiles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bitwise_not,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from reelpick.llm.scratch import ScratchStorage
from reelpick.operators.skew import hash_bucket, join_skewed_with_aggregate

SMALL_PART_FRACTION = 1 / 8

# The list of partitions that a bucket spans is paginated, so that no array grows with the bucket size.
PARTS_PER_PAGE = 256


def find_bucket_collisions(members: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return (node, bucket, head) for the (node, bucket, centrality) rows whose bucket has more than one member.

    `head` is the bucket's most central (centrality, node). Buckets with the same members are deduplicated.
    """
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("members"),
        struct(
            F.max("centrality").alias("centrality"),
            max_by("node", "centrality").alias("node"),
        ).alias("head"),
    )
    collisions = join_skewed_with_aggregate(
        members.select("node", "bucket"), buckets.filter(col("size") > 1), "bucket"
    )
    return scratch.table(
        collisions.select(
            "node", xxhash64("members", "head").alias("bucket"), "head"
        ).distinct()
    )


def centrality(score: Column) -> Column:
    """Return a sort key that increases with the integer `score`, using a node hash to break almost all ties."""
    return shiftleft(least(score, lit(2**38)).cast("long"), 24) + hash_bucket(
        ["node"], 2**24
    )


def assign_leaders(collisions: DataFrame) -> DataFrame:
    """Return (node, leader), picking the most central head among a node's buckets. A node may be its own leader."""
    return collisions.groupBy("node").agg(
        max_by("head.node", "head.centrality").alias("leader")
    )


def plan_tiles(
    collisions: DataFrame,
    followers: DataFrame,
    partition_weight: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return (tile, side, node, circle) assignments for the materialized `followers` (node, leader, close, weight).

    A tile compares `side` 1 with side 2, or side 0 with itself. A node that is not `close` to its leader forms a
    singleton cluster with its own `circle` id.
    """
    num_shared_partitions = math.ceil(
        (followers.agg(F.sum("weight")).first()[0] or 1) / partition_weight
    )
    groups = followers.groupBy("leader", "close").agg(
        (F.sum("weight") / partition_weight).alias("load")
    )
    dedicated_partition = xxhash64(
        "leader", "close", hash_bucket(["node"], ceil("load"))
    )
    partition = when(col("load") > SMALL_PART_FRACTION, dedicated_partition).otherwise(
        hash_bucket(["leader"], num_shared_partitions)
    )
    cluster_id = when(col("close"), col("leader")).otherwise(bitwise_not("node"))
    assignments = join_skewed_with_aggregate(followers, groups, ["leader", "close"])
    assignments = scratch.table(
        assignments.select("node", partition.alias("part"), cluster_id.alias("circle"))
    )

    # If two nodes in a bucket belong to different clusters, at least one is outside the cluster of the bucket's head.
    head_clusters = assignments.select(
        col("node").alias("head"), col("circle").alias("head_circle")
    )
    members = (
        collisions.withColumn("head", col("head.node"))
        .join(assignments, "node")
        .join(head_clusters, "head")
    )
    is_outside = (col("circle") != col("head_circle")).alias("outside")
    members = scratch.table(
        members.select("bucket", "node", "part", "circle", is_outside)
    )

    # In each of its buckets, a partition is a target for all `outside` nodes, and for the rest too if it contains one.
    outside_flags = when(col("outside"), array(lit(True), lit(False))).otherwise(
        array(lit(True))
    )
    page = hash_bucket(
        ["part"], math.ceil(num_shared_partitions / PARTS_PER_PAGE)
    ).alias("page")
    targets = members.withColumn("outside", explode(outside_flags)).groupBy(
        "bucket", "outside", page
    )
    with_targets = join_skewed_with_aggregate(
        members, targets.agg(collect_set("part").alias("hosts")), ["bucket", "outside"]
    )
    # A node's buckets mostly list the same target partitions, so deduplicate them before exploding.
    distinct_targets = array_distinct(flatten(collect_set("hosts"))).alias("hosts")
    routes = (
        with_targets.groupBy("node", "circle", "part", "page")
        .agg(distinct_targets)
        .withColumn("host", explode("hosts"))
    )
    tile = struct(
        least("part", "host").alias("low"), greatest("part", "host").alias("high")
    )
    side = (
        when(col("part") == col("host"), 0)
        .when(col("part") < col("host"), 1)
        .otherwise(2)
    )
    return routes.select(tile.alias("tile"), side.alias("side"), "node", "circle")
