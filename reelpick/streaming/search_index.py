"""Incremental search index updates from a stream of movie tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from reelpick.operators.catalog import tag_sets, with_tags_text
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.store import Store
from reelpick.streaming.runner import start_batches


def index_new_tags(
    tags: DataFrame, store: Store, out: Store, *, drain: bool = False
) -> StreamingQuery:
    """Upsert incoming tags into the search index, initializing it with untagged movies if it doesn't exist."""
    if not out.was_written(tables.SEARCH_INDEX):
        untagged_df = (
            store.read(tables.MOVIES)
            .distinct()
            .withColumn("tag_set", lit(None).cast("array<string>"))
        )
        out.replace(tables.SEARCH_INDEX, with_tags_text(untagged_df))

    def upsert_tags(batch_df: DataFrame, sink: Store) -> None:
        new_tags_df = tag_sets(batch_df).withColumnRenamed("tag_set", "new_tags")
        matched_df = sink.read(
            tables.SEARCH_INDEX, build_key_filter(batch_df, "mid")
        ).join(new_tags_df, "mid")
        merged_df = matched_df.withColumn(
            "tag_set", coalesce(array_union("tag_set", "new_tags"), "new_tags")
        )
        sink.upsert(tables.SEARCH_INDEX, with_tags_text(merged_df))

    return start_batches(
        "index_new_tags", tags.select("mid", "tag"), upsert_tags, out, drain
    )
