"""Earliest-deadline-first Pfair scheduling of one period, computed in parallel segments.

Subtask j (0-based) of an owner with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Scheduling the released subtask with the earliest deadline meets every
deadline. See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation"
(1996).

A segment needs only the subtasks pending at its start, which can be derived without scheduling all
earlier slots. The queue length after a slot is the number of subtasks released minus the slots
used. A subtask due after a segment boundary queues behind all those due before it, so it is
scheduled only when the queue becomes too short to hold it. This gives three steps:

1. For each subtask whose window spans its end boundary, a segment computes its minimum queue length
   since that subtask's release. Each owner has at most one such subtask.
2. A running minimum propagates this capacity (the `room` column) across the segments it spans.
3. Each segment keeps the latest-deadline subtasks that fit their capacity as its initial queue,
   then schedules its own slots.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list

from tapewright.llm.frames import arrow_schema
from tapewright.runtime import task_count

SLOTS_PER_SEGMENT = 1 << 16

_CAPACITY_SCHEMA = "border long, owner long, turn long, room long"
_SCHEDULE_SCHEMA = "slot long, deadline long, owner long, turn long, release long"


class Subtask(NamedTuple):
    """One slot of work for an owner. Subtasks sort in priority order."""

    deadline: int
    owner: int
    number: int
    release: int


class Period:
    """A scheduling period of `sum(shares)` slots. Owners are indices into `shares`."""

    def __init__(self, shares: Sequence[int]):
        self.shares = list(shares)
        self.length = sum(shares)

    def turn(self, owner: int, number: int) -> Subtask:
        """Return the owner's subtask `number`, with its release slot and deadline."""
        share = self.shares[owner]
        deadline = _ceil_div((number + 1) * self.length, share)
        return Subtask(deadline, owner, number, number * self.length // share)

    def serve(
        self, start: int, end: int, pending: Iterable[Subtask] = ()
    ) -> Iterator[Subtask]:
        """Yield the subtask for each slot in [start, end), breaking deadline ties by owner."""
        queue = sorted(pending)
        upcoming = sorted(
            self._released(start, end), key=attrgetter("release"), reverse=True
        )
        for slot in range(start, end):
            while upcoming and upcoming[-1].release == slot:
                heapq.heappush(queue, upcoming.pop())
            yield heapq.heappop(queue)

    def rooms(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield (owner, number, capacity in this segment) for subtasks whose window spans `end`."""
        n_pending = sum(self._n_released(share, start) for share in self.shares) - start
        releases = np.fromiter(
            (subtask.release - start for subtask in self._released(start, end)), int
        )
        queue_lengths = n_pending + np.cumsum(
            np.bincount(releases, minlength=end - start) - 1
        )
        suffix_min = np.minimum.accumulate(queue_lengths[::-1])[::-1].tolist()
        for owner, share in enumerate(self.shares):
            last_released = self.turn(owner, self._n_released(share, end) - 1)
            if last_released.deadline > end:
                yield owner, last_released.number, suffix_min[
                    max(last_released.release - start, 0)
                ]

    def waiting(self, capacities: Iterable[tuple[int, int, int]]) -> list[Subtask]:
        """Return the subtasks pending at a boundary, given the capacities of those spanning it."""
        queue = []
        for capacity, subtask in sorted(
            (capacity, self.turn(owner, number))
            for owner, number, capacity in capacities
        ):
            heapq.heappush(queue, subtask)
            if len(queue) > capacity:
                heapq.heappop(queue)
        return queue

    def _n_released(self, share: int, before: int) -> int:
        return _ceil_div(before * share, self.length)

    def _released(self, start: int, end: int) -> Iterator[Subtask]:
        for owner, share in enumerate(self.shares):
            for number in range(
                self._n_released(share, start), self._n_released(share, end)
            ):
                yield self.turn(owner, number)


def build_schedule(
    spark: SparkSession, shares: Sequence[int], segment_size: int | None = None
) -> DataFrame:
    """Return each `slot` of one period with its `owner`, `turn` number, `release` and `deadline`.

    The result is independent of `segment_size`, the number of slots a task processes at a time. The
    default is at least the number of owners, so boundary work costs no more than scheduling.
    """
    period, segment_size = Period(shares), segment_size or max(
        SLOTS_PER_SEGMENT, len(shares)
    )
    capacity_schema = arrow_schema(_CAPACITY_SCHEMA)
    schedule_schema = arrow_schema(_SCHEDULE_SCHEMA)

    def compute_capacities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for end in batch["border"].to_pylist():
                capacities = period.rooms(end - segment_size, end)
                yield _to_record_batch(
                    [(end, *entry) for entry in capacities], capacity_schema
                )

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, capacities in zip(batch["border"].to_pylist(), batch["rooms"]):
                end = min(start + segment_size, period.length)
                pending = period.waiting(capacities.as_py())
                scheduled = enumerate(period.serve(start, end, pending), start)
                yield _to_record_batch(
                    [(slot, *subtask) for slot, subtask in scheduled], schedule_schema
                )

    n_tasks = max(1, min(_ceil_div(period.length, segment_size), task_count(spark)))
    boundaries = spark.range(0, period.length, segment_size, n_tasks).toDF("border")
    since_release = Window.partitionBy("owner", "turn").orderBy("border")
    capacities = boundaries.filter("border > 0").mapInArrow(
        compute_capacities, _CAPACITY_SCHEMA
    )
    capacities = capacities.select(
        "border", array("owner", "turn", F.min("room").over(since_release))
    )
    return (
        boundaries.unionByName(
            capacities.toDF("border", "room"), allowMissingColumns=True
        )
        .repartition(n_tasks, "border")
        .groupBy("border")
        .agg(collect_list("room").alias("rooms"))
        .mapInArrow(schedule_segments, _SCHEDULE_SCHEMA)
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _to_record_batch(rows: list[tuple[int, ...]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, len(schema)).T), schema=schema
    )
