"""Candidate segment generation and segment-level feature extraction for PII tagging."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import hash_multipliers, splitmix64
from salesmart.llm.pii.patterns import Span

# Maximum entity length; a full IPv6 address has eight groups and seven colons.
MAX_TOKENS = 15
MAX_NAME_TOKENS = 5
CONTEXT_TOKENS = 3
FEATURE_BUCKETS = 1 << 16

# Cue words that indicate nearby PII, grouped by role.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "naming": "name dear signed regards sincerely attn",
    "dot": "dot",
    "at": "at",
    "street": "street st road rd avenue ave lane drive boulevard court",
    "month": """january february march april may june
        july august september october november december""",
    "birth": "born birth birthday dob",
    "phone": "phone tel telephone call mobile fax",
    "identity": "ssn passport",
    "account": "iban account card",
}
_ROLE_IDS = {role: role_id for role_id, role in enumerate(CUE_WORDS, 1)}
_ROLE_ID_BY_WORD = {
    word: _ROLE_IDS[role] for role, words in CUE_WORDS.items() for word in words.split()
}

# A line that fails the prefilter has no pattern matches and no candidate segments.
_TRIGGER_WORDS = " ".join(
    CUE_WORDS[role] for role in ("title", "naming", "dot")
).split()
PREFILTER_PATTERN = rf"(?i)[0-9@]|\b(?:{'|'.join(_TRIGGER_WORDS)})\b"

_MASK_CHAR = "\0"
_TOKEN = re.compile(r"[^\W_]+|\0+|\S")
_HEXADECIMAL = re.compile(r"[0-9a-fA-F]+")

# Token form IDs. Symbols use their code point offset by _CODE, so they never collide with these.
_WALL, _NUMBER, _SMALL, _TITLED, _CAPITALS, _HEX, _CODE = range(7)


def _extract_token_features(token: str) -> tuple[int, int, int, int]:
    """Return a token's form ID, form-specific length feature, role ID and digit count."""
    if not token[0].isalnum():
        return _WALL if token[0] == _MASK_CHAR else ord(token) + _CODE, 0, 0, 0
    if token.isalpha():
        form = _TITLED if token.istitle() else _CAPITALS if token.isupper() else _SMALL
        return form, len(token) == 1, _ROLE_ID_BY_WORD.get(token.lower(), 0), 0
    form = (
        _NUMBER if token.isdigit() else _HEX if _HEXADECIMAL.fullmatch(token) else _CODE
    )
    has_iban_prefix = (
        token[:2].isalpha() and token[:2].isupper() and token[2:4].isdigit()
    )
    return (
        _CODE if has_iban_prefix else form,
        min(len(token), 35),
        0,
        sum(map(str.isdigit, token)),
    )


def _mask_spans(line: str, spans: Sequence[Span]) -> str:
    characters = list(line)
    for _, start, end in spans:
        characters[start:end] = _MASK_CHAR * (end - start)
    return "".join(characters)


class Segments(NamedTuple):
    """Half-open token ranges ``[first, stop)``, with one feature row per segment."""

    first: np.ndarray
    stop: np.ndarray
    features: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        return Segments(*(field[mask] for field in self))


class Tokens:
    """The word, number and symbol tokens of a batch of lines, stored as flat arrays.

    Boundary tokens (``_WALL``) separate the lines and replace spans that were already detected.
    Segments never cross a boundary token.
    """

    def __init__(
        self, lines: Sequence[str], masked_spans: Sequence[Sequence[Span]]
    ) -> None:
        padding = [(-1, -1, -2, _WALL, 0, 0, 0)] * CONTEXT_TOKENS
        rows = list(padding)
        for line_idx, (line, spans) in enumerate(zip(lines, masked_spans, strict=True)):
            matches = _TOKEN.finditer(_mask_spans(line, spans) if spans else line)
            rows += [
                (line_idx, *match.span(), *_extract_token_features(match[0]))
                for match in matches
            ] + padding
        columns = np.array(rows, np.int64).T
        self.line, self.start, self.end, self.form, size, self.role, self.digits = (
            columns
        )
        self.is_glued = self.start == np.roll(self.end, 1)
        self.outline = self.form * 16 + self.role
        self.shape = self.outline * 64 + size
        self.cue = np.zeros_like(self.role)
        self.cue_distance = np.zeros_like(self.role)
        for distance in range(CONTEXT_TOKENS, 0, -1):
            role = np.roll(self.role, distance)
            is_cue = (role > 0) & (role != _ROLE_IDS["at"])
            self.cue[is_cue], self.cue_distance[is_cue] = role[is_cue], distance

    def candidates(self) -> Iterator[Segments]:
        """Yield candidate entity segments, one batch per segment length.

        A candidate starts with a word, number or opening parenthesis and ends with a word or
        number. It either contains a digit or a spelled-out "dot", or is short and follows a name cue.
        """
        is_word = (self.form > _WALL) & (self.form <= _CODE)
        is_anchor = (self.digits > 0) | (self.role == _ROLE_IDS["dot"])
        has_name_cue = np.isin(self.cue, (_ROLE_IDS["title"], _ROLE_IDS["naming"]))
        anchor_cumsum = np.cumsum(np.pad(is_anchor, (1, MAX_TOKENS - 1)))
        anchor_in_window = anchor_cumsum[MAX_TOKENS:] > anchor_cumsum[:-MAX_TOKENS]
        is_valid_start = is_word | (self.form == ord("(") + _CODE)
        first = np.flatnonzero(is_valid_start & (anchor_in_window | has_name_cue))

        # Running aggregates per segment: shape and outline hashes, role and form masks, digit count.
        aggregates = np.zeros((5, len(first)), np.int64)
        for length in range(1, MAX_TOKENS + 1):
            can_extend = self.form[first + length - 1] != _WALL
            first = first[can_extend]
            aggregates = aggregates[:, can_extend]
            last = first + length - 1
            shape_hash, outline_hash, role_mask, form_mask, digit_count = aggregates
            is_adjacent = self.is_glued[last] & (length > 1)
            shape_hash[:] = shape_hash * 1_000_003 + self.shape[last] * 2 + is_adjacent
            outline_hash[:] = (
                outline_hash * 1_000_003 + self.outline[last] * 2 + is_adjacent
            )
            role_mask |= 1 << self.role[last]
            form_mask |= 1 << (
                np.where(is_word[last], self.form[last], 8 + self.form[last] % 53)
            )
            digit_count += self.digits[last]
            has_anchor = anchor_cumsum[last + 1] > anchor_cumsum[first]
            is_candidate = is_word[last] & (
                has_anchor | has_name_cue[first] & (length <= MAX_NAME_TOKENS)
            )
            features = self._features(
                first[is_candidate], last[is_candidate], *aggregates[:, is_candidate]
            )
            yield Segments(first[is_candidate], last[is_candidate] + 1, features)

    def _features(
        self, first: np.ndarray, last: np.ndarray, *aggregates: np.ndarray
    ) -> np.ndarray:
        shape_hash, outline_hash, role_mask, form_mask, digit_count = aggregates
        length = last - first + 1
        cue = self.cue[first]
        outline = self.outline
        left_context = outline[first - 1] * 2 + self.is_glued[first]
        right_context = outline[last + 1] * 2 + self.is_glued[last + 1]
        templates = (
            (length * 0,),
            (shape_hash,),
            (outline_hash,),
            (digit_count, form_mask),
            (self.shape[first], self.shape[last]),
            (role_mask, outline[first], outline[last]),
            (role_mask, form_mask),
            (left_context, outline[first]),
            (
                left_context,
                outline[first],
                self.shape[first - 2],
                self.is_glued[first - 1],
            ),
            (right_context, outline[last]),
            (right_context, outline[last], outline[last + 2], self.is_glued[last + 2]),
            (right_context, outline[last - 1], self.shape[last], self.shape[last + 1]),
            (
                self.shape[first - 1],
                self.shape[first],
                outline[first + 1],
                outline[first + 2],
            ),
            (cue, outline_hash),
            (cue, digit_count),
            (cue, self.cue_distance[first], left_context, outline[first]),
        )
        factors = hash_multipliers(4).view(np.int64)
        keys = [
            sum(
                (part * factor for part, factor in zip(parts, factors, strict=False)),
                template_id,
            )
            for template_id, parts in enumerate(templates)
        ]
        return (splitmix64(np.stack(keys, axis=1)) % FEATURE_BUCKETS).astype(np.int32)


def concat_segments(batches: Iterator[Segments]) -> Segments:
    return Segments(*map(np.concatenate, zip(*batches, strict=True)))
