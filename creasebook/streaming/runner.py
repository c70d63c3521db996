"""Helper for starting a checkpointed streaming query that writes to a warehouse."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creasebook.sources.files import Location
from creasebook.sources.warehouse import MicroBatch, Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` every ``interval``, or with the ``availableNow`` trigger if it is None.

    Spark replays the uncommitted micro-batch on restart, so ``write_batch`` must be idempotent. The
    checkpoint is stored in the warehouse so that it always stays with the tables it tracks. Batch
    IDs are only meaningful within a checkpoint, so they are paired with a stream ID stored in it.
    """
    checkpoint_dir = Location(
        warehouse.spark, f"{warehouse.folder}/_checkpoints/{name}"
    )
    id_file = checkpoint_dir / "_stream_id"
    if not id_file.exists():
        id_file.create_text(uuid.uuid4().hex)
    stream_id = id_file.read_text()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/_checkpoints/{name}")
        .foreachBatch(
            lambda df, batch_id: write_batch(df, MicroBatch(stream_id, batch_id))
        )
        .trigger(**trigger)
        .start()
    )
