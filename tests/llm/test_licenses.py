"""Tests for license detection against brute-force matching of all text segments and templates."""

from __future__ import annotations

import itertools
import random
import textwrap

import regex
from pyspark.sql.functions import lit

from foldwise.llm import queries
from foldwise.llm.license_templates import APACHE_HEADER, MIT, TEMPLATES
from foldwise.llm.licenses import with_licenses
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_without_shuffle,
    documents,
    generate_text,
    read_parquet_rows,
)


def bigrams(text: str) -> set:
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(template)) for name, template in TEMPLATES]


def find_matching_runs(text: str) -> list[tuple[float, str]]:
    segments = regex.split(r"\n|[.!?][ \t-\r]", text)
    segments = [
        segment for segment in segments if regex.search(r"[\p{L}\p{N}]", segment)
    ]
    runs = []
    for start, end in itertools.combinations(range(len(segments) + 1), 2):
        run_bigrams = bigrams(" ".join(segments[start:end]))
        for name, template_bigrams in TEMPLATE_BIGRAMS:
            n_shared = len(run_bigrams & template_bigrams)
            n_total = len(run_bigrams) + len(template_bigrams)
            if 5 * n_shared >= 2 * n_total:
                runs.append(
                    (
                        2 * n_total - 5 * n_shared,
                        end - start,
                        name,
                        start,
                        -2 * n_shared / n_total,
                    )
                )
    matched_indices, matches = set(), []
    for _, length, name, start, neg_dice in sorted(runs):
        if matched_indices.isdisjoint(range(start, start + length)):
            matched_indices.update(range(start, start + length))
            matches.append((neg_dice, name))
    return matches


def brute_force_license_matches(text: str | None) -> list[tuple[str, float]]:
    split_patterns = (r"(?!)", r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?][ \t-\r]")
    candidates = find_matching_runs(text or "")
    for segment in {
        segment
        for pattern in split_patterns
        for segment in regex.split(pattern, text or "")
    }:
        segment_bigrams = bigrams(segment)
        candidates.append(
            min(
                (-2 * len(segment_bigrams & t) / (len(segment_bigrams) + len(t)), name)
                for name, t in TEMPLATE_BIGRAMS
            )
        )
    best_scores = {}
    for neg_dice, name in sorted(candidates):
        best_scores.setdefault(name, -neg_dice)
    return [(name, dice) for name, dice in best_scores.items() if dice >= 0.8]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(0)
    noisy_templates = [
        " ".join(word for word in template.split(" ") if rng.random() > drop_rate)
        for _, template in TEMPLATES
        for drop_rate in (0.05, 0.2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(30, 0)}\n\n{text}\n\n{generate_text(30, 1)}"
            for text in noisy_templates
        ],
        *noisy_templates,
    ]
    texts += [
        textwrap.fill(" ".join(rng.sample(noisy_templates[:60], 3)), 60)
        for _ in range(30)
    ]
    result_df = with_licenses(documents(spark, texts))
    assert values(result_df, "licenses", "doc_id") == list(
        map(brute_force_license_matches, texts)
    )
    assert_native_without_shuffle(result_df)


def test_detects_every_template_embedded_in_long_text(spark):
    filler = textwrap.fill(generate_text(300, 0), 70)
    names, texts = [], []
    for name, template in TEMPLATES:
        commented = textwrap.indent(
            textwrap.fill(template, 40, break_long_words=False), " * "
        )
        names += [name] * 3
        texts += [
            f"{filler}\n\n{template}\n\n{filler}",
            f"{filler}\n{commented}\n{filler}",
        ]
        texts.append(" ".join(f"{filler}. {template}. {filler}".split()))
    actual = values(with_licenses(documents(spark, texts)), "licenses", "doc_id")
    assert [
        name
        for name, matches in zip(names, actual, strict=True)
        if (name, 1.0) not in matches
    ] == []


def test_no_false_positives_within_or_across_licenses(spark):
    full_texts = dict(reversed(TEMPLATES))
    bsd2, bsd3, gpl3 = (
        full_texts[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0")
    )
    expected = {
        bsd3 + bsd3: ["BSD-3-Clause"],
        bsd2 + bsd3: ["BSD-2-Clause", "BSD-3-Clause"],
        textwrap.fill(gpl3, 30): ["GPL-3.0"],
        # Synthetic case: a license with many duplicate lines between its paragraphs.
        bsd2.replace("\n\n", "\nbr" * 500 + "\n"): ["BSD-2-Clause"],
    }
    texts = [
        f"{generate_text(300, 0)}\n{text}\n{generate_text(300, 1)}" for text in expected
    ]
    actual = values(with_licenses(documents(spark, texts)), "licenses", "doc_id")
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )


def test_identifies_full_texts_headers_and_notices(spark):
    commented = "\n".join(f"# {line}" for line in APACHE_HEADER.split("\n"))
    expected = {
        f"Copyright 2020 Somebody\n{MIT}": ["MIT"],
        f"{commented}\n\n{generate_text(900, 0)}": ["Apache-2.0"],
        f"{generate_text(50_000, 0)}. RELEASED UNDER THE MIT LICENCE. {generate_text(9, 1)}": [
            "MIT"
        ],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "The cafe is licensed under the town's bylaws. All tables reserved.": [],
    }
    actual = values(
        with_licenses(documents(spark, list(expected))), "licenses", "doc_id"
    )
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )


def test_handles_custom_templates_ties_duplicate_rows_and_column_collisions(spark):
    templates = [("b", "for our staff only"), ("a", "for our staff only"), ("none", "")]
    df = documents(spark, ["For our staff only!"] * 2, [None, None])
    result_df = with_licenses(df.withColumn("licenses", lit(0)), templates=templates)
    assert [row.licenses for row in result_df.collect()] == [[("a", 1.0)]] * 2
    assert with_licenses(documents(spark, []), templates=templates).collect() == []


def test_query_detects_license_notices_in_corpus(spark, medium_data):
    notices = {
        "MIT License": "MIT",
        "CC BY-NC 4": "CC-BY-NC-4.0",
        "Apache License": "Apache-2.0",
    }
    findings_by_doc = {
        row.doc_id: row
        for row in queries.license_findings(spark, medium_data).collect()
    }
    for row in read_parquet_rows(medium_data, "documents"):
        finding = findings_by_doc[row["doc_id"]]
        assert all(
            name in finding.licenses
            for phrase, name in notices.items()
            if phrase in row["text"]
        )
        assert finding.license is None or regex.search(
            "(?i)licen|reserved", row["text"]
        )
