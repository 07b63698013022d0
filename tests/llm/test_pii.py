"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

from recallyard.llm.pii import redact_personal_data
from recallyard.llm.pii_examples import generate_example_sentences
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, collect_sorted_rows
from tests.support import physical_plan


def collect_pii_column(spark, texts, column):
    result_df = redact_personal_data(make_documents_df(spark, list(enumerate(texts))))
    return [
        value for _, value in sorted(collect_sorted_rows(result_df, "doc_id", column))
    ]


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [
        *"..@@ -+(a😀\n",
        "0",
        "00",
        "1",
        "25",
        "255",
        "256",
        "1.2.",
        "4111 1111 ",
        "11111111",
    ]
    fragments += ["a@b.c", "+1 (555) ", "4111111111111111", "0.0.0.0255"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "7" * 3000,
        "x a@b.co " * 700,
        *EDGE_CASE_TEXTS,
    ]
    for text, spans in zip(
        texts, collect_pii_column(spark, texts, "pii_spans"), strict=True
    ):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        assert actual == brute_force.find_high_confidence_spans(text), text


def test_ambiguous_spans_are_classified_by_format_and_context(spark):
    key = "3f9a1c0de5b7482f6a90cd13e8b54f27a6d0913c"
    cases = {
        "﻿😀 ada@example.org, 192.0.2.7": "﻿😀 [EMAIL], [IP]",
        "ring +1 (202) 555-0147 today": "ring [PHONE] today",
        "call 2025550147 now": "call [PHONE] now",
        "order number 2025550147 shipped": "order number 2025550147 shipped",
        "it was 9807915762804490 then": "it was [CARD] then",
        "tracking code: 9807915762804490": "tracking code: 9807915762804490",
        f'token = "{key}" here': 'token = "[SECRET]" here',
        f"see commit {key}": f"see commit {key}",
        "ada [at] example [dot] org": "[EMAIL]",
        "SSN 078-05-1120.": "SSN [NATIONAL_ID].",
        "from 2001:db8:85a3:12f0:9a:8a2e:370:7334": "from [IP]",
        "on 2024-03-15 at 12:30:45, version 2.0": "on 2024-03-15 at 12:30:45, version 2.0",
        "192.0.2.7@example.org": "[EMAIL]",
        None: "",
    }
    assert collect_pii_column(spark, list(cases), "redacted_text") == list(
        cases.values()
    )


def test_detection_accuracy_on_held_out_sentences(spark):
    examples = generate_example_sentences(per_shape=5, seed=1)
    predictions = collect_pii_column(
        spark, [text for text, _, _ in examples], "pii_spans"
    )
    correct = [
        bool(spans) == (start < end)
        for spans, (_, start, end) in zip(predictions, examples)
    ]
    assert sum(correct) / len(correct) > 0.95


def test_very_long_texts_are_scanned_in_full(spark):
    prefixes = ["a" * 500_000, "1 " * 100_000, "b." * 200_000, "é c@d.eu " * 20_000]
    actual = collect_pii_column(
        spark, [f"{prefix} ada@example.org" for prefix in prefixes], "redacted_text"
    )
    assert actual == [
        f"{prefix} [EMAIL]".replace("c@d.eu", "[EMAIL]") for prefix in prefixes
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = physical_plan(
        redact_personal_data(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
