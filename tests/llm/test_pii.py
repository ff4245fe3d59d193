"""Tests for PII detection and redaction. All names, numbers and addresses are fictitious."""

import re
import time
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.pii import detection
from salesmart.llm.pii.examples import generate_synthetic_examples
from salesmart.llm.pii.lattice import Lattice
from salesmart.llm.pii.patterns import find_pattern_spans
from salesmart.session import create_small_dataframe
from tests.llm import corpus


def is_luhn_valid(digits):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


# Unoptimized reference regexes, each with a validator for the matched text and its digits.
REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [" ", *"a b.c @ _ . - +1 ( 0 00255. 256. 9. 4111111 ٣".split()]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_patterns_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    assert find_pattern_spans(text) == expected


def test_patterns_run_in_linear_time_on_repeated_characters():
    start = time.process_time()
    assert (
        find_pattern_spans(f"{'a' * 200_000} @ {'7' * 200_000} 1.2.3.{'9' * 10_000}")
        == []
    )
    assert time.process_time() - start < 5


@pytest.mark.parametrize("seed", range(6))
def test_lattice_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(0, 9, 7)
    stops = starts + rng.integers(1, 4, 7)
    scores = rng.normal(size=(7, 2))
    transitions = rng.normal(size=(2, 2))
    paths = {}
    for labels in product(range(3), repeat=7):
        segments = sorted(
            (starts[i], stops[i], i, n - 1) for i, n in enumerate(labels) if n
        )
        if all(a[1] <= b[0] for a, b in combinations(segments, 2)):
            transition_counts = np.zeros((2, 2))
            for a, b in combinations(segments, 2):
                transition_counts[a[3], b[3]] += a[1] == b[0]
            path_score = (
                sum(scores[i, kind] for *_, i, kind in segments)
                + (transition_counts * transitions).sum()
            )
            paths[labels] = np.exp(path_score), transition_counts
    lattice = Lattice(starts, stops)
    norm = sum(weight for weight, _ in paths.values())
    assert tuple(lattice.best_labels(scores, transitions)) == max(
        paths, key=lambda p: paths[p][0]
    )
    segment_marginals, transition_expectations = lattice.expectations(
        scores, transitions
    )
    weighted_labels = (
        weight * (np.array(path)[:, None] == [1, 2])
        for path, (weight, _) in paths.items()
    )
    assert segment_marginals == pytest.approx(sum(weighted_labels) / norm)
    assert transition_expectations == pytest.approx(
        sum(w * counts for w, counts in paths.values()) / norm
    )


@pytest.fixture(scope="module")
def tagger(spark):
    docs = corpus.create_documents_df(
        spark, [(n, corpus.generate_text(80, n)) for n in range(200)] + [(None, None)]
    )
    badges = [(f"badge Q{n}X{n} is here", [("badge", 6, 14)]) for n in range(100, 300)]
    ddl = "line string, spans array<struct<kind: string, start: int, end: int>>"
    return detection.train_tagger(
        docs, create_small_dataframe(spark, [*badges, (None, None)], ddl)
    )


def test_held_out_exact_span_precision_and_recall(tagger):
    held_out = generate_synthetic_examples(
        ["quite other words surround these entities today"], 600
    )
    lines = [example.line for example in held_out]
    predictions = tagger.tag(lines, [find_pattern_spans(line) for line in lines])
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {
        (i, *span)
        for i, (line, spans) in enumerate(held_out)
        for span in spans
        if not any(
            start < span.end and span.start < end
            for _, start, end in find_pattern_spans(line)
        )
    }
    assert len(actual & expected) >= 0.93 * max(len(actual), len(expected))


REDACTIONS = {
    "😀 write to jo.e@mail.example.com or 10.0.0.255": "😀 write to [EMAIL] or [IP]",
    "pay 4111 1111 1111 1111\nor 4111111111111112 now": "pay [CARD]\nor [ACCOUNT] now",
    "ring +1 (555) 010-9999 or call 555-010-9999 soon": "ring [PHONE] or call [LOCAL_PHONE] soon",
    "ask Dr. Vela Quorn of 12 Larch Street today": "ask Dr. [NAME] of [ADDRESS] today",
    "born on 1984-03-12 and SSN 000-12-3456": "born on [BIRTH_DATE] and SSN [NATIONAL_ID]",
    "mail vela [at] example [dot] org please": "mail [SPELLED_EMAIL] please",
    "the badge Q777X777 is new": "the badge [BADGE] is new",
    "both a@1.2.3.4 kinds": "both [EMAIL] kinds",
    f"{'word ' * 200_000}a@b.c": f"{'word ' * 200_000}[EMAIL]",
}
NON_PII_TEXTS = [
    None,
    "",
    "\n",
    "Version 2.0 was released on 1999-04-17 for $120.50",
    "the name of it",
]


def test_redaction_masks_only_pii(spark, tagger):
    texts = [*REDACTIONS, *NON_PII_TEXTS] * 2
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, list(enumerate(texts)))
    )
    rows = sorted(detection.redact(docs, tagger).collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == [*REDACTIONS.values(), *NON_PII_TEXTS] * 2
    corpus.assert_conflicting_columns_preserved(rows)


def test_span_offsets_count_code_points_across_lines(spark, tagger):
    text = "é😀\n1.2.3.4 by Mr. Oru\n\nü x@y.z 9.9.9.9"
    docs = corpus.create_documents_df(spark, [(None, text), (1, None)]).selectExpr(
        "*", "0 AS spans"
    )
    spans = dict(detection.detect_pii(docs, tagger).select("doc_id", "spans").collect())
    actual = [(span.kind, text[span.start : span.end]) for span in spans[None]]
    assert actual == [
        ("email", "x@y.z"),
        ("ip", "1.2.3.4"),
        ("ip", "9.9.9.9"),
        ("name", "Oru"),
    ]
    assert spans[1] == []


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.create_documents_df(spark, [])
    trained_tagger = detection.train_tagger(empty_df, made_up_lines=20)
    assert detection.redact(empty_df, trained_tagger).collect() == []
