"""Process a micro-batch in multiple steps, each committed separately.

An order-dependent job must read its entire backlog at once, since input files can be in any order. The backlog is
range-partitioned on the ordering column to avoid exhausting cluster resources or losing all progress in a crash.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.paths import SharedPath
from logloom.plans.sizing import measure_decoded_bytes, estimate_source_bytes
from logloom.plans.workspace import stage
from logloom.sources.pace import Pace


class StepPlanStore:
    """Persists each micro-batch's step boundaries before its first step, so that a retry uses the same steps."""

    def __init__(self, folder: SharedPath, pace: Pace):
        self._folder, self._pace = folder, pace
        self._planned_here: set[int] = set()

    def unfinished(
        self, batch_id: int, df: DataFrame
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the id and rows of each pending step.

        Step ids are sequential across batches. Advancing the iterator marks the previous step as complete.
        """
        first_id, boundaries = self._plan(batch_id, df)
        if not boundaries:
            yield first_id, df
            return
        sort_key = F.expr(self._pace.step_order)
        folder = self._folder / str(batch_id)
        num_done = bisect_left(
            range(len(boundaries)),
            True,
            key=lambda step: not (folder / f"done-{step}").exists(),
        )
        df = df.where(sort_key > boundaries[num_done - 1]) if num_done else df
        staged = stage(
            df.withColumn(
                "step_no",
                _count_boundaries_below(sort_key, boundaries, 0, len(boundaries)),
            ),
            partition_by=["step_no"],
        )
        for step in range(num_done, len(boundaries) + 1):
            yield first_id + step, staged.where(F.col("step_no") == step).drop(
                "step_no"
            )
            # The last step needs no marker file because the stream's own commit records its completion.
            if step < len(boundaries):
                (folder / f"done-{step}").write_text("")

    def _plan(self, batch_id: int, df: DataFrame) -> tuple[int, list[int]]:
        if not (self._folder / str(batch_id)).exists():
            prev_first_id, prev_boundaries = self._stored(batch_id - 1)
            temp_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
            (temp_dir / "plan.json").write_text(
                json.dumps([prev_first_id + len(prev_boundaries) + 1, self._cuts(df)])
            )
            temp_dir.rename_to(self._folder / str(batch_id))
            self._planned_here.add(batch_id)
            if batch_id - 1 in self._planned_here:
                self._planned_here.remove(batch_id - 1)
                (self._folder / str(batch_id - 1)).remove()
        return self._stored(batch_id)

    def _stored(self, batch_id: int) -> tuple[int, list[int]]:
        """Load a batch's plan. A batch without one is treated as a single step whose id is the batch id."""
        plan_file = self._folder / str(batch_id) / "plan.json"
        return (
            tuple(json.loads(plan_file.read_text()))
            if plan_file.exists()
            else (batch_id, [])
        )

    def _cuts(self, df: DataFrame) -> list[int]:
        """Return the ordering column's inclusive upper bound for each step but the last. Equal values share a step."""
        max_bytes = self._pace.bytes_per_step
        source_bytes = estimate_source_bytes(df)
        if max_bytes is None or source_bytes <= max_bytes:
            return []
        # Measure the actual size: filters may drop most of the file data, and broker sources report no size.
        num_steps = math.ceil(min(source_bytes, measure_decoded_bytes(df)) / max_bytes)
        if num_steps <= 1:
            return []
        quantiles = [step / num_steps for step in range(1, num_steps)]
        return sorted(
            set(
                df.agg(
                    F.percentile_approx(
                        F.expr(self._pace.step_order), quantiles, 50 * num_steps
                    )
                ).first()[0]
            )
        )


def _count_boundaries_below(
    sort_key: Column, boundaries: list[int], low: int, high: int
) -> Column:
    """Count the sorted ``boundaries`` below ``sort_key``, using a binary search between ``low`` and ``high``."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    lower = _count_boundaries_below(sort_key, boundaries, low, mid)
    upper = _count_boundaries_below(sort_key, boundaries, mid + 1, high)
    return F.when(sort_key <= boundaries[mid], lower).otherwise(upper)
