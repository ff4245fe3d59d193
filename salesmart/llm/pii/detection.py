"""Detect and redact PII in a DataFrame of documents.

Spans from the regex patterns are always kept. In the remaining text, a semi-Markov CRF detects
entities that have no fixed format or fail pattern validation: names, street addresses, birth dates,
account, national ID and passport numbers, local phone numbers, spelled-out email addresses and IPv6
addresses. It scores whole segments of bounded length and predicts boundaries and kinds jointly.

Entities never cross a line break. Names are detected only after a cue word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.frames import hash_sample
from salesmart.llm.pii.examples import generate_synthetic_examples
from salesmart.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from salesmart.llm.pii.segments import PREFILTER_PATTERN
from salesmart.llm.pii.tagger import Example, Tagger, fit_tagger
from salesmart.llm.text import decode_texts, make_text_udf

SYNTHETIC_LINES = 4000
MAX_ANNOTATED_LINES = 20_000
MAX_SNIPPETS = 1000
SNIPPET_CHARS = 200

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def train_tagger(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    made_up_lines: int = SYNTHETIC_LINES,
    max_annotated_lines: int = MAX_ANNOTATED_LINES,
) -> Tagger:
    """Train the CRF on synthetic PII embedded in corpus text, plus any annotated lines.

    Args:
        annotated: Rows with a ``line`` and its ``spans`` (``kind``, ``start`` and ``end``).
            Annotations may introduce new kinds.
        max_annotated_lines: Maximum number of annotated lines to train on, sampled by hash.
    """
    snippet = F.substring(
        "text", (F.length("text") / 2).cast("int"), F.lit(SNIPPET_CHARS)
    )
    snippets = hash_sample(
        docs.select(snippet.alias("snippet")), MAX_SNIPPETS, docs.count()
    ).collect()
    examples = generate_synthetic_examples(
        [text or "" for (text,) in snippets], made_up_lines
    )
    if annotated is not None:
        sampled = hash_sample(
            annotated.select("line", "spans").dropna(), max_annotated_lines
        )
        for line, spans in sampled.collect():
            examples.append(
                Example(line, [Span(span.kind, span.start, span.end) for span in spans])
            )
    order = np.random.default_rng(0).permutation(len(examples))
    return fit_tagger([examples[index] for index in order])


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return each text's spans sorted by kind and start, skipping lines that fail the prefilter."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        line_offsets[:-1] - line_offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    )
    line_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    )
    candidates = decode_texts(lines.take(line_indices))
    pattern_spans = [find_pattern_spans(line) for line in candidates]

    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for line, matched, predicted in zip(
        line_indices.to_pylist(),
        pattern_spans,
        tagger.tag(candidates, pattern_spans),
        strict=True,
    ):
        offset = int(line_offsets[line])
        spans_by_text[text_indices[line]] += [
            Span(kind, start + offset, end + offset)
            for kind, start, end in matched + predicted
        ]
    kinds = (*PATTERN_KINDS, *tagger.kinds)
    return [
        sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))
        for spans in spans_by_text
    ]


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def personal_data(tagger: Tagger) -> Column:
    """Return the PII spans in ``text`` as ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by kind (pattern kinds first), then by start. Null text yields an empty array.
    """
    detect_udf = make_text_udf(
        lambda texts: pa.array(_detect_spans(texts, tagger), pa.list_(_SPAN_TYPE)),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return detect_udf("text")


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with each document's ``personal_data``, without a shuffle."""
    return docs.withColumn("spans", personal_data(tagger))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = map(_redact_text, decode_texts(texts), _detect_spans(texts, tagger))
        return pc.if_else(texts.is_valid(), pa.array(redacted, pa.string()), None)

    return docs.withColumn("text", make_text_udf(redact_batch, "string")("text"))
