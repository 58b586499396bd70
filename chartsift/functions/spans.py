"""Column expressions for comparing spans within a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import let


def overlapping_pairs(spans: Column) -> Column:
    """Return each pair (``first``, ``second``) of overlapping spans once.

    A span is a struct whose first field is ``start`` and whose exclusive ``end`` is greater than ``start``. The
    cost is a sort plus the size of the result; disjoint spans are never compared.
    """

    def find_pairs(sorted_spans: Column) -> Column:
        def build_endpoints(side: str) -> Column:
            is_start = F.lit(side == "start").alias("opens")
            return F.transform(
                sorted_spans,
                lambda span, i: F.struct(
                    span[side].alias("offset"), is_start, i.alias("span")
                ),
            )

        endpoints = F.sort_array(
            F.concat(build_endpoints("start"), build_endpoints("end"))
        )
        ranked = F.transform(
            endpoints, lambda endpoint, rank: endpoint.withField("rank", rank)
        )

        def find_overlaps(end: Column, num_prior_ends: Column) -> Column:
            # A span overlaps exactly those later spans that start before it ends.
            num_started = end["rank"] - num_prior_ends
            overlapping = F.slice(
                sorted_spans, end["span"] + 2, num_started - end["span"] - 1
            )
            first = sorted_spans[end["span"]].alias("first")
            return F.transform(
                overlapping, lambda other: F.struct(first, other.alias("second"))
            )

        return F.flatten(
            F.transform(
                F.filter(ranked, lambda endpoint: ~endpoint["opens"]), find_overlaps
            )
        )

    return let(F.sort_array(spans), find_pairs)
