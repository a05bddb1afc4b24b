"""Detection and redaction of PII spans in text, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from foldwise.llm.expressions import (
    bind,
    extract_matches,
    null_to_empty,
    prefix_scan,
    unique_column_name,
)
from foldwise.llm.personal_data.features import feature_array
from foldwise.llm.personal_data.generators import (
    LENIENT_GENERATORS,
    KINDS,
    STRICT_GENERATORS,
    generate_candidate_spans,
)
from foldwise.llm.personal_data.selector import SpanSelector

_BLOCK_LENGTH = 256


def with_personal_data_spans(
    documents: DataFrame,
    selector: SpanSelector,
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace an array column of ``(kind, start, end, strict)``, sorted by start, then kind.

    Offsets are zero-based code points, and the end is exclusive. The array includes every strict
    match, plus every candidate the selector accepts that is not contained in another included span.
    Null and empty texts have no spans, long texts are not truncated, and duplicate rows are
    processed independently.
    """
    text = null_to_empty(text_col)
    candidates_col = unique_column_name(documents, "proposed")
    candidates = transform(
        generate_candidate_spans(text, LENIENT_GENERATORS),
        lambda span: span.withField("features", feature_array(span)),
    )
    accepted_spans = expr(f"filter({candidates_col}, span -> {selector.accepts})")
    spans = _resolve_spans(
        generate_candidate_spans(text, STRICT_GENERATORS), accepted_spans
    )
    return (
        documents.withColumn(candidates_col, candidates)
        .withColumn(output_col, spans)
        .drop(candidates_col)
    )


def redact(
    documents: DataFrame, selector: SpanSelector, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    text, spans = col(text_col), col(spans_col)
    redacted = when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    annotated_df = with_personal_data_spans(documents, selector, text_col, spans_col)
    return annotated_df.withColumn(text_col, redacted).drop(spans_col)


def _resolve_spans(strict_spans: Column, accepted_spans: Column) -> Column:
    def to_sortable_spans(spans: Column, is_lenient: bool) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span.start.alias("start"),
                (-span.end).alias("minus_end"),
                lit(is_lenient).alias("is_added"),
                span.kind.alias("kind"),
                span.end.alias("end"),
            ),
        )

    def drop_contained_candidates(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: ~span.is_added | (span.end > get(max_ends, index)),
            )

        return bind(_running_max_end(spans), filter_by_max_end)

    def with_output_sort_key(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        result = struct(*fields, (~span.is_added).alias("strict")).alias("result")
        return struct(span.start, array_position(lit(list(KINDS)), span.kind), result)

    sorted_spans = sort_array(
        concat(
            to_sortable_spans(strict_spans, False),
            to_sortable_spans(accepted_spans, True),
        )
    )
    return sort_array(
        transform(bind(sorted_spans, drop_contained_candidates), with_output_sort_key)
    ).result


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return prefix_scan(array_prepend(spans.end, 0), lambda a, b: greatest(a, b))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, splitting the text into blocks to avoid a scan per offset."""

    def build_redacted_text(context: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            previous_end = get(context.reach, index)
            placeholder = format_string("[%s]", upper(span.kind))
            gap = _substring_from_blocks(context.blocks, previous_end, span.start)
            return when(span.start >= previous_end, concat(gap, placeholder))

        suffix = _substring_from_blocks(
            context.blocks, element_at(context.reach, -1), length(text)
        )
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    blocks = extract_matches(text, f"(?s).{{1,{_BLOCK_LENGTH}}}+").alias("blocks")
    return bind(
        struct(blocks, _running_max_end(spans).alias("reach")), build_redacted_text
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        floor(offset / _BLOCK_LENGTH).cast("int") for offset in (start, end)
    )
    block_text = array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return substring(block_text, start % _BLOCK_LENGTH + 1, end - start)
