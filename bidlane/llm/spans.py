"""Column expressions for arrays of spans, which are structs with a `start` and an exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in order. Sorting dominates the cost.

    With starts and ends sorted independently, a gap can only occur between end i and start i + 1. The merged spans
    are the intervals between those gaps; the first and last gaps are unbounded on one side.
    """
    ends = array_prepend(sort_array(spans["end"]), lit(None).cast("long"))
    candidate_gaps = zip_with(ends, sort_array(spans["start"]), span)
    gaps = F.filter(
        candidate_gaps, lambda gap: coalesce(gap.start < gap.end, lit(True))
    )

    def gaps_to_spans(gaps: Column) -> Column:
        return transform(
            F.slice(gaps, 2, size(gaps) - 1),
            lambda gap, i: span(gaps[i].end, gap.start),
        )

    # Bind the gaps to a lambda argument so they are evaluated once instead of once per element.
    return transform(array(gaps), gaps_to_spans)[0]


def total_length(spans: Column) -> Column:
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)
