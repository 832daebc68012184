"""All-or-nothing admission of ordered requests against limited resource supplies."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelftrace.functions.numbers import null_to_zero
from shelftrace.operators.components import connected_components
from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.operators.running import with_running_totals
from shelftrace.runtime import materialize_with_count, materialize

_BATCH_ROWS = 10_000
# Up to this many lines, a sequential scan is faster than another pass of joins.
_FEW_LINES = 10_000
# A pass is slow if it resolves less than this fraction of the lines. A few are allowed, as one may unblock the next.
_SLOW_SHARE = 0.1
_SLOW_PASSES = 3


def admit_in_order(
    lines: DataFrame,
    supplies: DataFrame,
    *,
    queue: Sequence[str],
    request: str,
    resource: str,
    amount: str,
    supply: str,
) -> DataFrame:
    """Process requests in ascending order and return the `queue` and `request` columns of those admitted.

    `lines` has one row per request and resource, with a positive integer `amount`. An admitted request
    consumes its amounts; a rejected one consumes nothing, so later requests may still be admitted.

    Decisions that do not depend on other decisions are resolved with joins. A request is rejected if it exceeds the
    supply on its own, and admitted if it fits even after all earlier requests. For the rest, only the lines for
    oversubscribed resources matter, and the joins are repeated while they keep reducing those lines. The remainder is
    split into connected components, each of which is streamed in order in linear time.
    """
    request_key = [*queue, "_request"]
    lines_with_supply = lookup_join(lines, supplies, [*queue, resource], "left").select(
        *queue,
        F.col(request).alias("_request"),
        F.col(resource).alias("_resource"),
        F.col(amount).alias("_amount"),
        null_to_zero(supply).alias("_left"),
    )
    lines_with_supply, n_lines = materialize_with_count(lines_with_supply)
    contested, infeasible = _split_infeasible_requests(lines_with_supply, request_key)
    contested = materialize(contested)
    rejected_dfs = [infeasible]
    n_slow_passes = 0
    while n_slow_passes < _SLOW_PASSES:
        contested, infeasible = _admit_guaranteed_requests(contested, queue)
        rejected_dfs.append(infeasible)
        contested, n_contested = materialize_with_count(contested)
        if n_contested <= _FEW_LINES:
            break
        n_slow_passes += n_lines - n_contested < _SLOW_SHARE * n_lines
        n_lines = n_contested
    if n_contested:
        rejected_dfs.append(_refusals(contested, queue))

    requests = lines_with_supply.select(*request_key).distinct()
    return requests.join(
        union_all(*rejected_dfs), request_key, "left_anti"
    ).withColumnRenamed("_request", request)


def _split_infeasible_requests(
    lines: DataFrame, request_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of requests that fit the supply on their own, and the keys of requests that do not."""
    infeasible = (
        lines.where(F.col("_amount") > F.col("_left")).select(*request_key).distinct()
    )
    return lookup_join(lines, infeasible, request_key, "left_anti"), infeasible


def _admit_guaranteed_requests(
    lines: DataFrame, queue: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Admit requests that are guaranteed to fit. Return the still-contested lines and the newly infeasible requests."""
    request_key = [*queue, "_request"]
    resource_key = [*queue, "_resource"]
    amount = F.col("_amount")
    available = F.col("_left")
    cumulative_demand = with_running_totals(
        lines, resource_key, ["_request"], _asked=amount
    )
    undecided = materialize(
        cumulative_demand.where(F.col("_asked") > available)
        .select(*request_key)
        .distinct()
    )

    consumed = (
        lookup_join(lines, undecided, request_key, "left_anti")
        .groupBy(*resource_key)
        .agg(F.sum(amount).alias("_used"))
    )
    pending = lookup_join(
        lookup_join(lines, undecided, request_key, "left_semi"),
        consumed,
        resource_key,
        "left",
    )
    pending = materialize(
        pending.withColumn("_left", available - null_to_zero("_used")).drop("_used")
    )
    pending, infeasible = _split_infeasible_requests(pending, request_key)
    oversubscribed = (
        pending.groupBy(*resource_key)
        .agg((F.sum(amount) > F.max(available)).alias("_is_scarce"))
        .where("_is_scarce")
    )
    return lookup_join(pending, oversubscribed, resource_key, "left_semi"), infeasible


def _refusals(contested: DataFrame, queue: Sequence[str]) -> DataFrame:
    """Return the rejected requests by scanning each connected component in request order.

    Node ids are hashes. A collision is harmless, as it only causes two components to be scanned as one.
    """
    request_key = [*queue, "_request"]
    endpoints = {
        "node": F.xxhash64("_request", F.lit(0)),
        "neighbour": F.xxhash64("_resource", F.lit(1)),
    }
    edges = contested.withColumns(endpoints)
    sorted_lines = (
        lookup_join(edges, connected_components(edges, queue), [*queue, "node"])
        .select(*queue, "component", "_request", "_resource", "_amount", "_left")
        .repartition(*queue, "component")
        .sortWithinPartitions(*queue, "component", "_request")
    )
    schema = contested.select(*request_key).schema
    arrow_schema = to_arrow_schema(schema)
    get_component_key = itemgetter(*queue, "component")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        rejected_rows = (
            row
            for _, component in groupby(rows, get_component_key)
            for row in _iter_rejected_requests(component)
        )
        while chunk := list(islice(rejected_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return sorted_lines.mapInArrow(scan_partition, schema)


def _iter_rejected_requests(lines: Iterator[dict]) -> Iterator[dict]:
    """Yield one line per rejected request, keeping only the current request and the consumed amounts in memory."""
    consumed = Counter()
    for _, group in groupby(lines, itemgetter("_request")):
        request_lines = list(group)
        if all(
            consumed[line["_resource"]] + line["_amount"] <= line["_left"]
            for line in request_lines
        ):
            consumed.update(
                {line["_resource"]: line["_amount"] for line in request_lines}
            )
        else:
            yield request_lines[0]
