"""Aggregate summaries that SQL aggregates cannot represent, such as matrices, using tree reduction and shuffles.

The input is an RDD of blocks, each tagged with a ``fit`` ID. A *request* sums ``measure`` over the blocks of one
fit, and its key is either the fit ID or a tuple starting with it. Summaries are merged with ``+``.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import nullcontext
from typing import Any

from pyspark import RDD

from shiftwise import runtime

Key = int | tuple
Step = Callable[[Any, Any], Any]

# Use treeAggregate when per-task summary size times fan-in is within this limit; otherwise reduce by request key.
COLLECT_BYTES = 32 << 20
MERGE_FAN_IN = 64
# Maximum aggregation state per task. Requests are split across multiple jobs if their total size exceeds it.
TASK_BYTES = 512 << 20
# To reduce shuffle volume, each task reads one partition per ``COLLECT_BYTES`` of its summaries, up to this limit.
PARTITIONS_PER_TASK = 4

# Limit concurrent jobs with over ``COLLECT_BYTES`` of summaries per task, since each keeps them all on disk at once.
_large_job_semaphore = threading.BoundedSemaphore(2)


def get_fit_id(key: Key) -> int:
    """Return the fit ID from a request key."""
    return key[0] if isinstance(key, tuple) else key


def merge(left: Any, right: Any) -> Any:
    """Add two summaries, element-wise for tuples. Upcast float32 to float64, since the number of terms is unbounded."""
    if isinstance(left, tuple):
        return tuple(map(merge, left, right))
    return (
        left.astype(float) if getattr(left, "dtype", None) == "float32" else left
    ) + right


def aggregate(
    blocks: RDD,
    measure: Step,
    requests: Mapping[Key, Any],
    finish: Step,
    nbytes: int,
    cached: bool = False,
) -> dict[Key, Any]:
    """Compute ``finish(sum of measure(block, argument), argument)`` for each request.

    ``nbytes`` is an upper bound on the size of one summary. Set ``cached`` if the blocks are read from a cache;
    shuffle files are then removed before the call returns.
    """
    batch_size = max(1, TASK_BYTES // max(nbytes, 1))
    keys = list(requests)
    results = {}
    for start in range(0, len(keys), batch_size):
        request_batch = {key: requests[key] for key in keys[start : start + batch_size]}
        with runtime.SharedParams(blocks.context, request_batch) as params:
            results |= _run_aggregation(
                blocks, measure, params, finish, len(request_batch) * nbytes, cached
            )
    return results


def _run_aggregation(
    blocks: RDD,
    measure: Step,
    params: runtime.SharedParams,
    finish: Step,
    task_bytes: int,
    cached: bool,
) -> dict[Key, Any]:
    keys_by_fit = _keys_by_fit(params.keys)

    def sum_partition(partition: Iterable) -> Iterator[dict[Key, Any]]:
        totals = {}
        for block in partition:
            for key in keys_by_fit[block.fit]:
                summary = measure(block, params[key])
                totals[key] = merge(totals[key], summary) if key in totals else summary
        yield totals

    n_partitions = blocks.getNumPartitions()
    if min(n_partitions, MERGE_FAN_IN) * task_bytes <= COLLECT_BYTES:
        depth = math.ceil(math.log(max(n_partitions, 2), MERGE_FAN_IN))
        totals = blocks.mapPartitions(sum_partition).treeAggregate(
            {}, _merge_by_key, _merge_by_key, depth
        )
        return {key: finish(total, params[key]) for key, total in totals.items()}

    cores = blocks.context.defaultParallelism
    partitions_per_task = min(
        PARTITIONS_PER_TASK, 1 + task_bytes // max(COLLECT_BYTES, 1)
    )
    tasks = min(n_partitions, max(cores, n_partitions // partitions_per_task))
    partials = (
        (blocks.coalesce(tasks) if tasks < n_partitions else blocks)
        .mapPartitions(sum_partition)
        .flatMap(dict.items)
    )
    if tasks > MERGE_FAN_IN:
        salted = partials.mapPartitionsWithIndex(
            lambda idx, sums: (((k, idx // MERGE_FAN_IN), v) for k, v in sums)
        )
        partials = salted.reduceByKey(merge, cores).map(lambda kv: (kv[0][0], kv[1]))
    key_to_index = {key: idx for idx, key in enumerate(params.keys)}
    totals = partials.reduceByKey(
        merge, min(cores, len(key_to_index)), key_to_index.get
    )
    with _large_job_semaphore if task_bytes > COLLECT_BYTES else nullcontext():
        return _collect(
            totals.map(lambda kv: (kv[0], finish(kv[1], params[kv[0]]))), cached
        )


def solve_by_fit(
    blocks: RDD,
    combine: Callable[[list], Any],
    solve: Step,
    requests: Mapping[Key, Any],
    cached: bool = False,
) -> dict[Key, Any]:
    """Compute ``solve(combine(the fit's blocks), argument)`` for each request. Callers must bound each fit's size."""
    keys_by_fit = _keys_by_fit(requests)
    with runtime.SharedParams(blocks.context, requests) as params:

        def solve_fit(group: tuple[int, Iterable]) -> list[tuple[Key, Any]]:
            combined = combine(list(group[1]))
            return [
                (key, solve(combined, params[key])) for key in keys_by_fit[group[0]]
            ]

        requested_blocks = blocks.filter(lambda block: block.fit in keys_by_fit)
        return _collect(
            requested_blocks.groupBy(lambda block: block.fit, len(keys_by_fit)).flatMap(
                solve_fit
            ),
            cached,
        )


def _collect(results: RDD, cached: bool) -> dict[Key, Any]:
    """Collect the results into a dict and, if ``cached`` is set, remove their shuffle files.

    Spark would otherwise keep the shuffle files of hundreds of scans until the driver runs garbage collection.
    """
    collected = results.collectAsMap()
    # Cleanup stops at a cached RDD. Without one it would remove upstream shuffles that other jobs may be reading.
    if cached:
        results.cleanShuffleDependencies(blocking=True)
    return collected


def _keys_by_fit(keys: Iterable[Key]) -> dict[int, list[Key]]:
    keys_by_fit = defaultdict(list)
    for key in keys:
        keys_by_fit[get_fit_id(key)].append(key)
    return keys_by_fit


def _merge_by_key(left: dict[Key, Any], right: dict[Key, Any]) -> dict[Key, Any]:
    return left | {
        key: merge(left[key], summary) if key in left else summary
        for key, summary in right.items()
    }
