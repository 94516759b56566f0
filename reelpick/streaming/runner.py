"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelpick.sources.files import FileSystem
from reelpick.sources.scratch import materialize, scratch_scope
from reelpick.sources.store import BATCH_LABEL, Store

BATCH_INTERVAL = "2 seconds"

ApplyBatch = Callable[[DataFrame, Store], object]


def start_writer(
    name: str, writer: DataStreamWriter, out: Store, drain: bool
) -> StreamingQuery:
    """Start a writer with its checkpoint under `name` in `out`."""
    triggered = (
        writer.trigger(availableNow=True)
        if drain
        else writer.trigger(processingTime=BATCH_INTERVAL)
    )
    return triggered.option("checkpointLocation", _checkpoint_path(name, out)).start()


def claim_checkpoint(name: str, job: str, out: Store) -> None:
    """Register `job` as the checkpoint's owner, or raise ValueError if another job owns it.

    Jobs that maintain the same tables share a checkpoint name, but must not resume from each other's offsets.
    """
    fs = FileSystem(out.spark, out.root)
    owner_dir = f"{_checkpoint_path(name, out)}/owner"
    if not (owners := fs.names_in(owner_dir)):
        fs.create_empty(f"{owner_dir}/{job}")
    elif owners != [job]:
        raise ValueError(
            f"{out.root} holds the tables and the checkpoint of {owners[0]}; give {job} another folder"
        )


def start_batches(
    name: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    out: Store,
    drain: bool,
    mode: str = "append",
) -> StreamingQuery:
    """Call `apply_batch(batch_df, sink)` for every micro-batch of `stream_df` in the given output mode.

    Each batch is materialized, so streaming state is updated exactly once, however often `apply_batch` reads it.

    Spark replays interrupted batches. To make writes idempotent, `sink` is `out` labelled with the query and batch
    IDs, so a replay writes only to the tables that the first attempt didn't update.
    """
    query_id: Future[str] = Future()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(
                materialize(batch_df, out.spark),
                out.once(f"{BATCH_LABEL}{query_id.result()}-{batch_id}"),
            )

    query = start_writer(
        name, stream_df.writeStream.outputMode(mode).foreachBatch(run_batch), out, drain
    )
    query_id.set_result(query.id)
    return query


def _checkpoint_path(name: str, out: Store) -> str:
    return f"{out.root}/_checkpoints/{name}"
