"""Near-duplicate documents by MinHash with tensored banding (Christiani, "Fast Locality-Sensitive Hashing Frameworks
for Approximate Near Neighbor Search")."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from reelpick.llm import arrays, tiles
from reelpick.llm.components import assign_component_ids
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.words import find_words
from reelpick.operators.arrays import from_matrix, concat_ranges
from reelpick.operators.ranking import first_per_group
from reelpick.operators.skew import broadcast_if_small, join_skewed_with_aggregate

BATCH_BYTES = 1 << 20
SHINGLES_PER_PART = 500_000
MIN_DOCUMENT_WEIGHT = 400


@dataclass(frozen=True)
class MinHashParams:
    """Documents are linked if their sets of shingles have a Jaccard similarity of `percent` or more.

    A half key is made of `hashes_per_half` MinHashes, and there are two collections of `halves` half keys. Every pair
    of one from each is the key of a table, so by default 96 MinHashes serve 256 tables instead of 16. A pair right at
    the threshold shares no key with probability `miss` at most, and that falls steeply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 3
    miss: float = 2.5e-5
    seed: int = 0

    @property
    def halves(self) -> int:
        differ = 1 - (self.percent / 100) ** self.hashes_per_half
        return math.ceil(math.log(self.miss / 2, differ)) if differ else 1

    def links(self, shared, size, other_size):
        """The exact test, on columns or on arrays."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashParams = MinHashParams(),
    part_weight: int = SHINGLES_PER_PART,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    A document's set is its distinct shingles of words, with A to Z in lower case, each as a 64-bit hash. A document
    shorter than a shingle has its whole sequence as the only one. Candidates are confirmed on their full sets, and
    none is dropped, however crowded its bucket. `component_id` is the smallest id that links lead to, and `kept` says
    that it is the document's own.

    A text that is null or has no words is linked with nothing. Repeated rows are linked, and get the same result. A
    null id is a component's id only if it has no other. Other columns are ignored, and an empty table gives an empty
    one. A text of any length is taken whole.
    """
    labels = _label_components(docs, similarity, part_weight)
    return labels.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashParams = MinHashParams()
) -> DataFrame:
    """One unchanged row of `docs` for each component of `near_duplicates`: one with the smallest id."""
    firsts = _label_components(docs, similarity, SHINGLES_PER_PART).filter(
        _is_representative()
    )
    chosen = firsts.groupBy(
        coalesce("component", col("row_key.low")).alias("group"), "component_id"
    )
    chosen = chosen.agg(F.min("row_key").alias("row_key")).select("row_key")
    rows = first_per_group(
        docs.select(_row_key(), struct("*").alias("row")), ["row_key"], ["row.doc_id"]
    )
    return rows.join(chosen, "row_key", "left_semi").select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words = find_words(pc.ascii_lower(texts))
    tokens, sets = words.hashes(), []
    shingles = arrays.hash_windows(tokens, shingle_words)
    for start, end in zip(
        words.word_offsets[:-1].tolist(), words.word_offsets[1:].tolist()
    ):
        if end - start < shingle_words:
            sets.append(
                arrays.mix64(
                    arrays.hash_windows(tokens[start:end], end - start)
                    + np.uint64(end - start)
                )
            )
        else:
            ordered = np.sort(shingles[start : end - shingle_words + 1])
            sets.append(ordered[arrays.group_starts(ordered)])
    return sets


def half_keys(sets: list[np.ndarray], similarity: MinHashParams) -> np.ndarray:
    """For each set, its first collection of half keys followed by its second. Those of an empty set mean nothing."""
    values = np.concatenate([*sets, np.zeros(1, np.uint64)]).astype(np.uint32)
    offsets = arrays.lengths_to_offsets([len(shingles) for shingles in sets])
    permuted = np.empty_like(values)
    shape = (similarity.hashes_per_half, 2 * similarity.halves)
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        | 1
    )
    keys = arrays.mix64(np.arange(1, shape[1] + 1, dtype=np.uint64))
    for row in multipliers:
        lowest = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets)[:-1]
            for factor in row
        ]
        keys = arrays.hash_pairs(keys, np.column_stack(lowest))
    return keys.view(np.int64)


def _row_key() -> Column:
    """128 bits that tell rows apart even where ids are null or repeated."""
    values = col("doc_id").isNull(), "doc_id", "text"
    return struct(
        xxhash64(*values).alias("low"), xxhash64(lit(1), *values).alias("high")
    ).alias("row_key")


def _is_representative() -> Column:
    return col("doc_id").eqNullSafe(col("component_id"))


def _label_components(
    docs: DataFrame, similarity: MinHashParams, part_weight: int
) -> DataFrame:
    """(row_key, doc_id, n_shingles, component, component_id). Documents with equal sets are one node."""

    def sign(sets: list[np.ndarray]) -> dict:
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_digest": pa.array(
                [blake2b(shingles, digest_size=16).digest() for shingles in sets]
            ),
            "halves": from_matrix(half_keys(sets, similarity)),
        }

    texts = docs.select(_row_key(), "doc_id", "text")
    signed = _map_shingle_sets(
        texts,
        similarity,
        sign,
        "n_shingles long, set_digest binary, halves array<long>",
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        signed = scratch.table(signed)
        scratch.size_for(signed.count())
        filled, empty = (
            signed.filter(test)
            for test in (col("n_shingles") > 0, col("n_shingles") == 0)
        )
        nodes = first_per_group(filled, ["set_digest"], [asc_nulls_last("doc_id")])
        nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))
        links = _find_duplicate_edges(texts, nodes, similarity, part_weight, scratch)
        labels = assign_component_ids(
            nodes.select("node", "set_digest", "doc_id"), links, "doc_id", scratch
        )
        labels = filled.join(
            labels.select("set_digest", "component", "component_id"), "set_digest"
        )
        labels = labels.unionByName(
            empty.withColumn("component_id", col("doc_id")), allowMissingColumns=True
        )
        return ScratchStorage(docs.sparkSession).table(
            labels.drop("set_digest", "halves")
        )


def _map_shingle_sets(
    texts: DataFrame,
    similarity: MinHashParams,
    describe: Callable[[list], dict],
    added: str,
) -> DataFrame:
    """Replace `text` by the columns that `describe` makes of the shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch(batches, "text", BATCH_BYTES):
            others = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                others | describe(shingle_sets(batch["text"], similarity.shingle_words))
            )

    return texts.mapInArrow(run, f"{texts.drop('text').schema.toDDL()}, {added}")


def _assign_lsh_buckets(
    nodes: DataFrame, halves: int, scratch: ScratchStorage
) -> DataFrame:
    """(node, bucket, centrality). A half key that no other node has can't make a shared key, so it is not combined."""
    entries = nodes.select("node", posexplode("halves").alias("place", "half"))
    shared = join_skewed_with_aggregate(
        entries, entries.groupBy("half").count().filter(col("count") > 1), "half"
    )
    in_first = col("place") < halves
    collections = shared.groupBy("node").agg(
        collect_list(when(in_first, col("half"))).alias("firsts"),
        collect_list(when(~in_first, col("half"))).alias("seconds"),
        tiles.centrality(F.sum("count")).alias("centrality"),
    )
    pairs = scratch.table(collections).withColumn("first", explode("firsts"))
    pairs = pairs.withColumn("second", explode("seconds"))
    return pairs.select(
        "node", xxhash64("first", "second").alias("bucket"), "centrality"
    )


def _find_duplicate_edges(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: MinHashParams,
    part_weight: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """(node, other): confirmed links that connect the same nodes as all confirmed candidates would."""

    def listed(sets: list[np.ndarray]) -> dict:
        offsets = arrays.lengths_to_offsets([len(shingles) for shingles in sets])
        return {
            "shingles": arrays.to_list_array(
                np.concatenate(sets).view(np.int64), offsets
            )
        }

    mates = tiles.find_bucket_collisions(
        _assign_lsh_buckets(nodes, similarity.halves, scratch), scratch
    )
    suspects = scratch.table(
        tiles.assign_leaders(mates).join(nodes.select("node", "row_key"), "node")
    )
    suspects = first_per_group(
        texts.join(broadcast_if_small(suspects), "row_key"), ["node"], ["leader"]
    )
    suspects = suspects.select("node", "leader", "text")
    sets = scratch.table(
        _map_shingle_sets(suspects, similarity, listed, "shingles array<long>")
    )

    led = sets.join(
        sets.select(col("node").alias("leader"), col("shingles").alias("theirs")),
        "leader",
    )
    shared = array_intersect("shingles", "theirs")
    sizes = (
        F.size(shingles).cast("long") for shingles in (shared, "shingles", "theirs")
    )
    weight = greatest(F.size("shingles"), lit(MIN_DOCUMENT_WEIGHT)).alias("weight")
    followers = scratch.table(
        led.select("node", "leader", similarity.links(*sizes).alias("close"), weight)
    )

    visits = tiles.plan_tiles(mates, followers, part_weight, scratch).join(
        sets.drop("leader"), "node"
    )
    across = visits.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(tile, similarity), "node long, other long"
    )
    return scratch.table(
        across.union(
            followers.filter("close and node != leader").select("node", "leader")
        )
    )


def _verify_tile(tile: pa.Table, similarity: MinHashParams) -> pa.Table:
    """A spanning forest of the tile's confirmed candidates. Those that are connected already are not compared."""
    nodes, sides, groups = (
        np.asarray(tile[name]).copy() for name in ("node", "side", "circle")
    )
    sizes = np.asarray(pc.list_value_length(tile["shingles"]), np.int64)
    offsets = arrays.lengths_to_offsets(sizes)
    shingles = np.asarray(pc.list_flatten(tile["shingles"]))
    keys = half_keys(
        np.split(shingles.view(np.uint64), offsets[1:-1]), similarity
    ).reshape(len(nodes), 2, -1)
    distinct, codes = np.unique(shingles, return_inverse=True)
    marked, links = np.zeros(len(distinct), bool), []
    for one in np.flatnonzero(sides < 2):
        facing = sides == 2 if sides[one] else np.arange(len(nodes)) > one
        others = np.flatnonzero(facing & (groups != groups[one]))
        if not len(
            others := others[(keys[others] == keys[one]).any(axis=2).all(axis=1)]
        ):
            continue
        own = codes[offsets[one] : offsets[one + 1]]
        marked[own] = True
        hits = marked[codes[concat_ranges(offsets[others], sizes[others])]]
        marked[own] = False
        shared = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        linked = others[similarity.links(shared, sizes[one], sizes[others])]
        joined, firsts = np.unique(groups[linked], return_index=True)
        links += [(nodes[one], other) for other in nodes[linked[firsts]]]
        groups[np.isin(groups, joined)] = groups[one]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "other"])
