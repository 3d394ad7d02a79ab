"""Streaming sink that stores records as documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.positions import document_id
from logloom.operators import decoding
from logloom.paths import SharedPath
from logloom.sinks.tables import BatchTable
from logloom.sources.pace import Pace
from logloom.streaming.batches import MicroBatch, BatchOutputs
from logloom.streaming.consumer import consume

# Callback that receives a batch of documents and its batch id.
DocumentWriter = Callable[[DataFrame, int], None]


class DocumentSink:
    """Writes accepted records to ``documents``, partitioned by collection, and all others to ``quarantine``.

    Document ids are derived from record positions, so replays are idempotent. ``forward`` is called with each
    batch's documents before they are committed, and is called again if the batch is retried.
    """

    def __init__(self, output: SharedPath, forward: DocumentWriter | None = None):
        self._output = output
        self._forward = forward
        self.documents = BatchTable(
            output / "documents", partition_by=["collection_name"]
        )
        self.quarantine = BatchTable(output / "quarantine")

    def run(
        self,
        log: DataFrame,
        convert: Callable[[DataFrame], DataFrame],
        pace: Pace,
        collection: str | None = None,
    ) -> None:
        """Consume ``log`` and store its records as documents.

        ``convert`` must add the document and status columns, plus collection_name unless ``collection`` is given.
        """

        def process_batch(batch: MicroBatch) -> BatchOutputs:
            documents = decoding.accepted(batch.rows).select(
                document_id().alias("doc_id"),
                (
                    "collection_name"
                    if collection is None
                    else F.lit(collection).alias("collection_name")
                ),
                "topic",
                *(
                    name
                    for name in ("schema_id", "record_name")
                    if name in batch.rows.columns
                ),
                "document",
            )
            if self._forward:
                self._forward(documents, batch.id)
            return {
                self.documents: documents,
                self.quarantine: decoding.get_quarantined_records(batch.rows),
            }

        consume(log, process_batch, self._output, pace, decode=convert)
