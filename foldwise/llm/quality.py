"""Heuristic quality rules, run as a cascade that short-circuits at the first rejection.

Rules are ordered by rejections per unit of cost, both measured on a sample. The order affects only
the cost of rejecting a text and which rule is reported, never whether the text is kept.
All rules are native row-level expressions, so the corpus is not shuffled.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    flatten,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldwise.llm.expressions import (
    WORD_PATTERN,
    bind,
    extract_matches,
    null_to_empty,
    zip_with_next,
    with_struct_fields,
    split_words,
)
from foldwise.runtime.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

WINDOW_WORDS = 8

# Lower bound on a rule's cost, since shorter timings are noise.
_MIN_COST_SECONDS = 0.005


@dataclass(frozen=True)
class TextMetrics:
    """The ``METRICS`` of one text, looked up by name and computed on demand.

    Nearly all metrics need ``words``, so the text is split once for the whole cascade.
    """

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name] if name in self.known else METRICS[name](self).cast("long")
        )

    @property
    def lines(self) -> Column:
        """The lines that contain at least one word."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_characters(text: Column, character_class: str) -> Column:
    return length(array_join(extract_matches(text, f"{character_class}+"), ""))


def _count_duplicates(items: Column) -> Column:
    """Count the elements that duplicate an earlier element."""
    return bind(
        items, lambda bound_items: size(bound_items) - size(array_distinct(bound_items))
    )


def _count_consecutive_duplicates(items: Column) -> Column:
    """Count the elements that equal the immediately preceding element."""
    return size(
        array_remove(zip_with_next(items, lambda left, right: left == right), False)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any window of ``WINDOW_WORDS`` words that occurs more than once."""
    # Distinct hashes imply distinct windows, so most texts skip the exact comparison.
    may_repeat = _count_duplicates(_window_hashes(words)) > 0
    return when(
        may_repeat, bind(_repeated_window_starts(words), _count_covered_words)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash every sliding window by combining the hashes of progressively longer n-grams."""
    hashes, ngram_size = words, 1
    while ngram_size < WINDOW_WORDS:
        step = min(ngram_size, WINDOW_WORDS - ngram_size)
        hashes = zip_with_next(hashes, lambda left, right: xxhash64(left, right), step)
        ngram_size += step
    return hashes


def _repeated_window_starts(words: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""

    def build_window(start: Column) -> Column:
        passage = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(passage.alias("passage"), start.alias("start"))

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        return when(left.passage == right.passage, array(left.start, right.start))

    windows = transform(
        sequence(lit(1), size(words) - (WINDOW_WORDS - 1)), build_window
    )
    duplicate_starts = zip_with_next(sort_array(windows), get_starts_if_equal)
    return sort_array(flatten(array_compact(duplicate_starts)))


def _count_covered_words(starts: Column) -> Column:
    increments = zip_with_next(
        starts, lambda left, right: least(right - left, lit(WINDOW_WORDS))
    )
    covered_count = aggregate(
        increments, lit(WINDOW_WORDS), lambda total, increment: total + increment
    )
    return when(size(starts) > 0, covered_count).otherwise(0)


METRICS: Mapping[str, Callable[[TextMetrics], Column]] = {
    "n_chars": lambda metrics: length(metrics.text),
    "n_words": lambda metrics: size(metrics.words),
    "word_chars": lambda metrics: length(array_join(metrics.words, "")),
    "n_symbols": lambda metrics: _count_characters(metrics.text, r"[#*$%&|<>]"),
    "n_capitals": lambda metrics: _count_characters(metrics.text, r"\p{Lu}"),
    "n_lines": lambda metrics: size(metrics.lines),
    "n_dup_lines": lambda metrics: _count_duplicates(metrics.lines),
    "n_echoed_words": lambda metrics: _count_consecutive_duplicates(metrics.words),
    "n_repeat_words": lambda metrics: _count_repeated_words(metrics.words),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over ``TextMetrics``. A null result keeps the text."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _is_out_of_range(value: Column, low: float, high: float) -> Column:
    return bind(value, lambda bound_value: ~bound_value.between(low, high))


TOO_SHORT = QualityRule("too_short", lambda metrics: metrics["n_words"] < 20)
REPETITIVE = QualityRule(
    "repetitive",
    lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
)

# Based on the filters of Rae et al. 2021, excluding the language-specific ones.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols", lambda metrics: 10 * metrics["n_symbols"] > metrics["n_words"]
    ),
    QualityRule(
        "shouting", lambda metrics: 5 * metrics["n_capitals"] > 2 * metrics["n_chars"]
    ),
    QualityRule(
        "stutter",
        lambda metrics: 100 * metrics["n_echoed_words"] > 30 * metrics["n_words"],
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 2 * metrics["n_dup_lines"] > metrics["n_lines"],
    ),
    QualityRule(
        "word_length",
        lambda metrics: _is_out_of_range(
            try_divide(metrics["word_chars"], metrics["n_words"]), 2, 12
        ),
    ),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_col: str = "text",
    sample_rows: int = 2_000,
) -> list[QualityRule]:
    """Return the rules in execution order, based on profiling about ``sample_rows`` texts."""

    def evaluate_all_rules(metrics: TextMetrics) -> Column:
        return array(*[rule.rejects(metrics).eqNullSafe(True) for rule in rules])

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    with temporary_tables():
        sample_df = materialize(
            documents.select(text_col).sample(fraction, seed=0).repartition(1)
        ).frame
        verdicts_df = sample_df.select(
            _evaluate_metrics(text_col, evaluate_all_rules).alias("verdicts")
        )
        verdict_counts = {
            tuple(key): n
            for key, n in verdicts_df.groupBy("verdicts").count().collect()
        }
        baseline_seconds = _time_rule(
            sample_df, _evaluate_metrics(text_col, METRICS["n_words"])
        )
        timings = [
            _time_rule(sample_df, _evaluate_metrics(text_col, rule.rejects))
            for rule in rules
        ]
    costs = [max(seconds - baseline_seconds, _MIN_COST_SECONDS) for seconds in timings]
    order = order_by_rejections_per_cost(verdict_counts, costs)
    log.info(
        "quality cascade: %s",
        ", ".join(f"{rules[i].name} {costs[i]:.3f} s" for i in order),
    )
    return [rules[index] for index in order]


def order_by_rejections_per_cost(
    verdict_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Greedily order rule indices by rejections per unit of cost, breaking ties by lower cost.

    ``verdict_counts`` holds the number of texts for each combination of verdicts, so a rule is
    scored only on the texts that no earlier rule has rejected.
    """
    order: list[int] = []
    while len(order) < len(costs):
        scores = {
            rule: sum(
                count for verdicts, count in verdict_counts.items() if verdicts[rule]
            )
            / cost
            for rule, cost in enumerate(costs)
            if rule not in order
        }
        order.append(
            min((-score, costs[rule], rule) for rule, score in scores.items())[-1]
        )
        verdict_counts = {
            verdicts: n
            for verdicts, n in verdict_counts.items()
            if not verdicts[order[-1]]
        }
    return order


def with_quality(
    documents: DataFrame,
    cascade: Sequence[QualityRule],
    text_col: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the metrics named in ``report``, then ``rejected_by`` and ``kept``, to every row.

    ``rejected_by`` names the first rule in the cascade that rejects the text. Null text is treated
    as empty, duplicate rows are evaluated independently, and existing columns with the same names
    are replaced.
    """

    def evaluate_quality(metrics: TextMetrics) -> Column:
        def with_verdict(reported_metrics: Column) -> Column:
            cached_metrics = replace(
                metrics, known={name: reported_metrics[name] for name in report}
            )
            return reported_metrics.withField(
                "rejected_by", _first_failed_rule(cascade, cached_metrics)
            )

        return bind(
            struct(*[metrics[name].alias(name) for name in report]), with_verdict
        )

    evaluated_df = with_struct_fields(
        documents,
        _evaluate_metrics(text_col, evaluate_quality),
        [*report, "rejected_by"],
    )
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def drop_low_quality(
    documents: DataFrame, cascade: Sequence[QualityRule], text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return documents.filter(
        _evaluate_metrics(
            text_col, lambda metrics: _first_failed_rule(cascade, metrics).isNull()
        )
    )


def _evaluate_metrics(
    text_col: str, compute: Callable[[TextMetrics], Column]
) -> Column:
    text = null_to_empty(text_col)
    return bind(split_words(text), lambda words: compute(TextMetrics(text, words)))


def _first_failed_rule(cascade: Sequence[QualityRule], metrics: TextMetrics) -> Column:
    """Return the first failed rule's name, or null. ``coalesce`` short-circuits the later rules."""
    names = [when(rule.rejects(metrics), rule.name) for rule in cascade]
    return coalesce(*names, lit(None).cast("string"))


def _time_rule(sample_df: DataFrame, verdict: Column) -> float:
    writer = (
        sample_df.select(verdict.alias("verdict")).write.format("noop").mode("append")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
