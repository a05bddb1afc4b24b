"""Detect license texts and notices using the Dice coefficient of their word bigrams.

A notice is a small part of its document, so the templates are compared with the full text, with
each paragraph, line and sentence, and with spans of consecutive lines and sentences, which may
cross paragraphs. Size bounds prune the templates in two stages with no false negatives: first by
their overlap with the full text, which lets most texts skip segmentation entirely, and then by the
size of each segment or span. The templates are literals in the query plan, so the scan is one
native expression per row, without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_union,
    concat,
    concat_ws,
    element_at,
    exists,
    get,
    least,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from foldwise.llm.expressions import (
    bind,
    typed_literal,
    extract_matches,
    null_to_empty,
    zip_with_next,
)
from foldwise.llm.license_templates import TEMPLATES

# Delimiter patterns for paragraphs, lines and sentences.
_SEGMENT_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")

# Spans that could still match (open) and spans that do (found). Segment indexes are 0-based.
_SCAN_STATE_SCHEMA = """struct<
    open: array<struct<first: int, bigrams: array<string>>>,
    found: array<struct<
        minus_surplus: bigint, pieces: int, license: string, first: int, minus_dice: double
    >>
>"""


def with_licenses(
    documents: DataFrame,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_percent: int = 80,
) -> DataFrame:
    """Add or replace the ``licenses`` column, an array of ``(license, dice)``, best match first.

    ``templates`` holds (license name, text) pairs. Each text segment is assigned to its most
    similar template if the Dice coefficient is at least ``least_percent``. When matching spans
    overlap, the one with the most shared bigrams above the threshold is kept, so a fragment of one
    license is not misclassified as a related one. Each license is listed once with its highest
    coefficient, and ties are broken by ascending name. Null and empty texts yield an empty array,
    duplicate rows are scanned independently, and empty input produces empty output.
    """
    if not 0 < least_percent <= 100:
        raise ValueError("least_percent must lie between 1 and 100")
    matcher = _LicenseMatcher.of(documents.sparkSession, templates, least_percent)
    return documents.withColumn(
        "licenses",
        bind(matcher.matches(null_to_empty(text_col)), _deduplicate_licenses),
    )


def extract_bigrams(text: Column) -> Column:
    """Return word bigrams, normalizing case, punctuation and the British spelling "licence"."""
    return zip_with_next(_tokenize(text), _make_bigram)


def _tokenize(text: Column) -> Column:
    return extract_matches(
        regexp_replace(lower(text), "licence", "license"), r"[\p{L}\p{N}]+"
    )


def _make_bigram(one: Column, two: Column) -> Column:
    return concat_ws(" ", one, two)


def _split_segments(text: Column) -> Column:
    """Split text into segments with ``bigrams`` and ``joint``, the bigram across the left edge."""

    def build_segments(segments: Column) -> Column:
        def build_segment(words: Column, index: Column) -> Column:
            boundary_bigram = _make_bigram(
                element_at(get(segments, index - 1), -1), words[0]
            )
            bigrams = array_distinct(zip_with_next(words, _make_bigram))
            return struct(
                index.alias("at"),
                boundary_bigram.alias("joint"),
                bigrams.alias("bigrams"),
            )

        return transform(segments, build_segment)

    tokenized = transform(split(text, "|".join(_SEGMENT_DELIMITERS)), _tokenize)
    return bind(F.filter(tokenized, lambda words: F.size(words) > 0), build_segments)


@dataclass(frozen=True)
class _LicenseMatcher:
    """Matches text against ``templates``, each a ``license`` with its distinct ``bigrams``.

    ``vocabulary`` is the union of all template bigrams.
    """

    templates: Column
    vocabulary: list[str]
    least_percent: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        least_percent: int,
    ) -> _LicenseMatcher:
        """Build a matcher, tokenizing templates in Spark so they are normalized like the input."""
        template_texts = typed_literal([text for _, text in templates], "array<string>")
        bigrams_expr = transform(
            template_texts, lambda text: array_distinct(extract_bigrams(text))
        )
        bigram_sets = spark.range(1, numPartitions=1).select(bigrams_expr).first()[0]
        entries = [
            {"license": name, "bigrams": bigrams}
            for (name, _), bigrams in zip(templates, bigram_sets)
        ]
        templates_col = typed_literal(
            entries, "array<struct<license: string, bigrams: array<string>>>"
        )
        return cls(templates_col, sorted(set().union(*bigram_sets)), least_percent)

    def matches(self, text: Column) -> Column:
        """Return ``(minus_dice, license)`` for matching segments and spans, in ascending order."""

        def match_segments(candidates: Column) -> Column:
            segments = concat(
                array(text),
                *[split(text, delimiter) for delimiter in _SEGMENT_DELIMITERS],
            )
            best_matches = transform(
                array_distinct(segments),
                lambda segment: self._best(candidates, segment),
            )
            all_matches = sort_array(
                concat(array_compact(best_matches), self._runs(candidates, text))
            )
            return when(F.size(candidates) > 0, all_matches).otherwise(array())

        return bind(
            bind(self._familiar(extract_bigrams(text)), self._candidates),
            match_segments,
        )

    def _familiar(self, bigrams: Column) -> Column:
        """Return the distinct bigrams that are in the template vocabulary."""
        return array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(self.vocabulary))
        )

    def _candidates(self, known_bigrams: Column) -> Column:
        """Return the templates whose overlap with the full text is large enough for a match."""

        def has_enough_overlap(overlap: Column, template: Column) -> Column:
            return bind(overlap, lambda count: self._reaches(count, count, template))

        def is_candidate(template: Column) -> Column:
            overlap = F.size(array_intersect(known_bigrams, template.bigrams))
            return has_enough_overlap(
                F.size(known_bigrams), template
            ) & has_enough_overlap(overlap, template)

        return F.filter(self.templates, is_candidate)

    def _best(self, candidates: Column, segment: Column) -> Column:
        def find_best_match(bigrams: Column) -> Column:
            size = F.size(bigrams)

            def score_template(template: Column) -> Column:
                overlap = F.size(array_intersect(bigrams, template.bigrams))
                return bind(overlap, lambda count: self._ranked(count, size, template))

            return array_min(
                transform(self._of_similar_size(candidates, size), score_template)
            )

        return bind(array_distinct(extract_bigrams(segment)), find_best_match)

    def _runs(self, candidates: Column, text: Column) -> Column:
        """Find matching spans in one pass, keeping each span open while it could still match."""

        def scan_segment(state: Column, segment: Column) -> Column:
            def update_state(spans: Column) -> Column:
                new_matches = transform(
                    spans, lambda span: self._strongest(candidates, span, segment.at)
                )
                all_matches = concat(state.found, array_compact(new_matches))
                return struct(spans.alias("open"), all_matches.alias("found"))

            return bind(self._extended(candidates, state.open, segment), update_state)

        initial_state = typed_literal({"open": [], "found": []}, _SCAN_STATE_SCHEMA)
        return bind(
            aggregate(_split_segments(text), initial_state, scan_segment).found,
            _drop_overlapping_matches,
        )

    def _extended(self, candidates: Column, spans: Column, segment: Column) -> Column:
        """Return the open spans that end at ``segment``, longest first."""

        def extend_span(span: Column) -> Column:
            new_bigrams = array_append(segment.bigrams, segment.joint)
            return span.withField("bigrams", array_union(span.bigrams, new_bigrams))

        def deduplicate_spans(open_spans: Column) -> Column:
            # Each span contains the next, so equal sizes imply equal bigram sets (e.g. with
            # repeated lines). Keep the shortest such span.
            return F.filter(
                open_spans,
                lambda span, i: ~F.size(span.bigrams).eqNullSafe(
                    F.size(get(open_spans, i + 1).bigrams)
                ),
            )

        extended_spans = F.filter(
            transform(spans, extend_span), lambda span: self._may_grow(candidates, span)
        )
        new_span = struct(segment.at.alias("first"), segment.bigrams.alias("bigrams"))
        return bind(concat(extended_spans, array(new_span)), deduplicate_spans)

    def _may_grow(self, candidates: Column, span: Column) -> Column:
        """Check whether the span overlaps a template and would match given the missing bigrams."""

        def may_match(template: Column) -> Column:
            size = F.size(span.bigrams)
            template_size = F.size(template.bigrams)

            def matches_if_completed(overlap: Column) -> Column:
                return (overlap > 0) & self._reaches(
                    template_size, size + template_size - overlap, template
                )

            overlap = F.size(array_intersect(span.bigrams, template.bigrams))
            return self._reaches(template_size, size, template) & bind(
                overlap, matches_if_completed
            )

        return exists(candidates, may_match)

    def _strongest(
        self, candidates: Column, span: Column, last_index: Column
    ) -> Column:
        """Return the span's match with the largest margin over the threshold, or null."""
        size = F.size(span.bigrams)

        def score_template(template: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                span_match = struct(
                    (-self._surplus(overlap, size, template)).alias("minus_surplus"),
                    (last_index - span.first + 1).alias("pieces"),
                    template.license.alias("license"),
                    span.first.alias("first"),
                    (-_dice_coefficient(overlap, size, template)).alias("minus_dice"),
                )
                return when(self._reaches(overlap, size, template), span_match)

            return bind(
                F.size(array_intersect(span.bigrams, template.bigrams)), build_match
            )

        return array_min(
            transform(self._of_similar_size(candidates, size), score_template)
        )

    def _of_similar_size(self, candidates: Column, size: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            return self._reaches(least(size, F.size(template.bigrams)), size, template)

        return F.filter(candidates, has_similar_size)

    def _ranked(self, overlap: Column, size: Column, template: Column) -> Column:
        dice = _dice_coefficient(overlap, size, template)
        scored_match = struct(
            (-dice).alias("minus_dice"), template.license.alias("license")
        )
        return when(self._reaches(overlap, size, template), scored_match)

    def _reaches(self, overlap: Column, size: Column, template: Column) -> Column:
        """Check whether sharing ``overlap`` of ``size`` bigrams with the template is a match."""
        return (overlap > 0) & (self._surplus(overlap, size, template) >= 0)

    def _surplus(self, overlap: Column, size: Column, template: Column) -> Column:
        """Return the number of shared bigrams above the match threshold, scaled by 200."""
        total_size = size.cast("long") + F.size(template.bigrams)
        return 200 * overlap.cast("long") - self.least_percent * total_size


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + F.size(template.bigrams))


def _drop_overlapping_matches(found: Column) -> Column:
    """Greedily select non-overlapping spans, best first, as ``(minus_dice, license)`` structs."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (span.first < other.first + other.pieces) & (
                other.first < span.first + span.pieces
            )

        return when(exists(acc, overlaps), acc).otherwise(concat(acc, array(span)))

    def to_scored_match(span: Column) -> Column:
        return struct(
            span.minus_dice.alias("minus_dice"), span.license.alias("license")
        )

    return transform(
        aggregate(sort_array(found), F.slice(found, 1, 0), append_if_disjoint),
        to_scored_match,
    )


def _deduplicate_licenses(ranked: Column) -> Column:
    def get_best_match(name: Column) -> Column:
        best_match = element_at(
            ranked, array_position(ranked.license, name).cast("int")
        )
        return struct(name.alias("license"), (-best_match.minus_dice).alias("dice"))

    return transform(array_distinct(ranked.license), get_best_match)
