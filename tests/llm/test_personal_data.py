"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from foldwise.llm import queries
from foldwise.llm.personal_data.examples import generate_synthetic_examples
from foldwise.llm.personal_data.generators import (
    LENIENT_GENERATORS,
    generate_candidate_spans,
)
from foldwise.llm.personal_data.redaction import redact, with_personal_data_spans
from foldwise.llm.personal_data.selector import (
    calibrate_thresholds,
    default_selector,
    fit_selector,
)
from foldwise.operators.persistence import load_model, save_model
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_without_shuffle,
    documents,
    make_documents_table,
    generate_text,
    read_parquet_rows,
    write_tables,
)


def is_valid_card_number(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def selector(spark):
    return default_selector(spark)


def test_query_strict_spans_match_reference_patterns(spark, small_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "25",
        "0256",
        "007",
        "1.2.3",
        "😀",
        "\n",
    ]
    fragments += ["4111111111111111", "5550100", "x"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += EDGE_CASE_TEXTS[:-1] + [
        row["text"] for row in read_parquet_rows(small_data, "documents")
    ]
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    rows = sorted(queries.personal_data_spans(spark, data_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = find_strict_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert [span for span in row.spans.split(",") if span in expected] == expected
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_precision_and_recall_on_unseen_examples(spark, selector):
    spans_df = with_personal_data_spans(
        generate_synthetic_examples(spark, 2000, seed=1), selector, "text", "found"
    )
    expected, detected, lenient = set(), set(), set()
    for i, row in enumerate(spans_df.collect()):
        expected |= {(i, *span) for span in row.spans}
        detected |= {(i, *span[:3]) for span in row.found}
        lenient |= {(i, *span[:3]) for span in row.found if not span.strict}
    assert (
        len(expected & detected) / len(expected) > 0.97
        and len(expected & lenient) / len(lenient) > 0.97
    )


def test_redaction_depends_on_format_and_context(spark, selector):
    expected_redactions = {
        "😀 ann@example.org, 10.0.0.1 or +1 (202) 555-0100.": "😀 [EMAIL], [IP] or [PHONE].",
        "Write to ann [at] example [dot] org soon": "Write to [EMAIL] soon",
        "mistyped 4111111111111112 here": "mistyped [CARD] here",
        "Please call me on 2025550100.": "Please call me on [PHONE].",
        "It is 078-05-1120, they said": "It is [NATIONAL_ID], they said",
        f'set token = "{"3fa9" * 10}" now': 'set token = "[SECRET]" now',
        "4111111111111111@example.org": "[EMAIL]",
    }
    clean_texts = [
        "Your order 4111111111111112 has left",
        "It was seen 2025550100 times between 1999-2004, last on 2024-03-01 at 12:30:45.",
        f"See commit {'3fa9' * 10} and ISBN 978-3-161-48410-0. Note: nothing else.",
        generate_text(300, 0),
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact(
        documents(spark, [*expected_redactions, *clean_texts]), selector
    )
    assert values(redacted_df, "text", "doc_id") == [
        *expected_redactions.values(),
        *clean_texts,
    ]
    assert_native_without_shuffle(redacted_df)


def test_redacts_obfuscated_emails(spark, selector):
    addresses = [
        "ann at example [dot] org",
        "ann at example(dot)org",
        "ann[at)example.org",
    ]
    addresses.append("ann at one.two.three.four.example [dot] org")
    clean_text = "Look at example.org for the dot product"
    texts = [*[f"Write to {address} soon" for address in addresses], clean_text]
    redacted = values(redact(documents(spark, texts), selector), "text", "doc_id")
    assert redacted == [*["Write to [EMAIL] soon"] * len(addresses), clean_text]


def test_prefilter_preserves_all_candidate_spans(spark):
    rng = random.Random(0)
    separators = [
        " at ",
        "[at]",
        "(at]",
        " [dot] ",
        "(dot)",
        "[dot)",
        " dot ",
        ".",
        " ",
    ]
    texts = ["ab".join(["", *rng.choices(separators, k=3), ""]) for _ in range(500)]
    text_col = col("text")
    unfiltered_spans = concat(
        *[generator.spans(text_col) for generator in LENIENT_GENERATORS]
    )
    assert (
        documents(spark, texts)
        .filter(
            generate_candidate_spans(text_col, LENIENT_GENERATORS) != unfiltered_spans
        )
        .count()
        == 0
    )


def test_fully_redacts_long_secrets_in_assignments(spark, selector):
    def random_alphanumeric(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    # These tokens are synthetic, not real credentials.
    rng = random.Random(0)
    lengths = (150, 400, 50_000)
    tokens = [
        f"eyJ{random_alphanumeric(33)}.{random_alphanumeric(length)}.{random_alphanumeric(43)}"
        for length in lengths
    ]
    tokens += [
        f"{random_alphanumeric(length)}+{random_alphanumeric(9)}/{random_alphanumeric(70)}+{random_alphanumeric(5)}"
        for length in lengths
    ]
    templates = ["use token={}. Then", 'api_key: "{}" then']
    texts = [template.format(token) for token in tokens for template in templates]
    clean_text = f"See https://example.org/{generate_text(90, 0).replace(' ', '/')}.html for more"
    redacted = values(
        redact(documents(spark, [*texts, clean_text]), selector), "text", "doc_id"
    )
    assert redacted == [
        *[template.format("[SECRET]") for template in templates] * len(tokens),
        clean_text,
    ]


def test_redacts_corpus_pii_and_preserves_clean_documents(spark, selector, medium_data):
    pii_pattern = re.compile(r"@\w|\d{16}|\d{3}-\d{4}|(\d+\.){3}\d|[0-9a-f]{40}")
    texts = [row["text"] for row in read_parquet_rows(medium_data, "documents")]
    redacted = values(redact(documents(spark, texts), selector), "text", "doc_id")
    assert [match[0] for match in map(pii_pattern.search, redacted) if match] == []
    assert all(
        redacted_text == text or pii_pattern.search(text)
        for text, redacted_text in zip(texts, redacted)
    )


def test_redacts_adjacent_values(spark, selector):
    pii_values = [
        "4111111111111112",
        "+1 (202) 555-0100",
        "10.0.0.1",
        "ann7@example.org",
    ]
    texts = [
        f"and {first} {second} then" for first in pii_values for second in pii_values
    ]
    redacted = values(redact(documents(spark, texts), selector), "text", "doc_id")
    assert [text for text in redacted if re.search(r"\d", text)] == []


def test_selector_save_load_round_trip(spark, selector, tmp_path):
    save_model(spark, selector, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == selector


def test_handles_long_tokens_and_many_spans(spark, selector):
    texts = [
        "7" * 60_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1 " * 20_000,
    ]
    redacted = values(redact(documents(spark, texts), selector), "text", "doc_id")
    assert redacted == [*texts[:2], "[EMAIL]", "é [IP] " * 20_000]


def test_calibrates_thresholds_to_target_probability(spark):
    labels_by_margin = {3.0: [1, 1, 1, 1], 1.0: [1, 1, 1, 0], -1.0: [1, 0, 0, 0]}
    rows = [
        {"kind": "a", "margin": margin, "label": label}
        for margin, labels in labels_by_margin.items()
        for label in labels
    ]
    rows.append({"kind": "b", "margin": 9.0, "label": 0})
    scored_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert [calibrate_thresholds(scored_df, p) for p in (0.9, 0.5)] == [
        {"a": 2.0},
        {"a": 0.0},
    ]


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    strict_selector = fit_selector(generate_synthetic_examples(spark, 0))
    assert redact(documents(spark, []), strict_selector).collect() == []
    colliding_columns = {
        name: lit(1) for name in ("spans", "_spans", "_proposed", "span")
    }
    df = documents(spark, ["at 1.2.3.4"] * 2, [None, None]).withColumns(
        colliding_columns
    )
    assert redact(df, strict_selector).collect() == [(None, "at [IP]", 1, 1, 1, 1)] * 2
