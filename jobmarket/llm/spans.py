"""Helpers for text spans detected by a scanner: arrays of ``(kind, start, end)`` structs.

Offsets are zero-based code point positions, ``end`` is exclusive, and arrays are sorted by start.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.arrays import let, running_max

CHUNK_SIZE = 1024


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(kind, content)``, once per overlapping group."""

    def rewrite(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            indices = F.sequence(
                (start / CHUNK_SIZE).cast("int"), (end / CHUNK_SIZE).cast("int")
            )
            segment = F.array_join(
                F.transform(indices, lambda i: F.get(context["chunks"], i)), ""
            )
            return F.substring(segment, start % CHUNK_SIZE + 1, end - start)

        def render_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(context["reach"], index - 1), F.lit(0))
            new_text = replacement(span["kind"], slice_text(span["start"], span["end"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), new_text),
            )

        tail = slice_text(F.array_max(context["reach"]), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    # substring scans from the start of the string, so chunk the text to keep each scan short.
    context = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_SIZE}}}+"), 0).alias(
            "chunks"
        ),
        running_max(spans["end"]).alias("reach"),
    )
    return F.when(F.size(spans) > 0, let(context, rewrite)).otherwise(text)
