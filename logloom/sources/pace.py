"""Micro-batch size limits and trigger settings for streaming queries."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Pace:
    """Rate limits and trigger configuration for a streaming job.

    Without ``poll_interval``, the job stops once all available input is processed. With an interval such as
    "1 second", it runs until the query is stopped. File batches are limited by ``files_per_batch``, falling
    back to ``bytes_per_batch``. Broker batches are limited by ``records_per_batch``.

    A batch larger than ``bytes_per_step`` is split into steps of roughly that size, each committed separately.
    A step covers a range of ``step_order``, an integer SQL expression, regardless of which files hold its rows.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    records_per_batch: int | None = None
    poll_interval: str | None = None
    bytes_per_step: int | None = None
    step_order: str = "unix_micros(arrival_ts)"

    def file_options(self) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return (
            {"maxBytesPerTrigger": self.bytes_per_batch} if self.bytes_per_batch else {}
        )

    def broker_options(self) -> dict[str, int]:
        return (
            {"maxOffsetsPerTrigger": self.records_per_batch}
            if self.records_per_batch
            else {}
        )

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )


_DEFAULT_MAX_BYTES = 256 * 2**30
_DEFAULT_MAX_RECORDS = 10**9

# Processes a large backlog in bounded batches of files, limiting the work lost on failure.
DRAIN = Pace(bytes_per_batch=_DEFAULT_MAX_BYTES, records_per_batch=_DEFAULT_MAX_RECORDS)

# For order-sensitive jobs. All files are read in one batch, so results are correct regardless of file layout.
# Smaller batches are equally correct as long as later files contain later rows.
IN_ARRIVAL_ORDER = Pace(bytes_per_step=_DEFAULT_MAX_BYTES)
IN_OFFSET_ORDER = Pace(
    bytes_per_step=_DEFAULT_MAX_BYTES,
    records_per_batch=_DEFAULT_MAX_RECORDS,
    step_order="log_offset",
)
