"""Detect benchmark contamination in a corpus, including paraphrased items.

Every passage of every document is projected into a latent semantic space and compared with the
benchmark's passages by cosine similarity. This step only generates candidates. A candidate is a
leak if most of the item's words around that passage appear in the same order in the document (their
longest common subsequence), or if fewer do but the item's answer appears nearby.

The benchmark is split into blocks of bounded size, each with its own latent space, which is fitted
on the block and the whole corpus. As many blocks as fit a fixed memory budget are sent to the
executors together and matched in a single scan of the corpus, which is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import list_array, struct_array
from salesmart.llm.frames import filter_by_row_keys, row_key, salted_lookup_join
from salesmart.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_term_statistics,
    to_term_ids,
)
from salesmart.llm.text import make_text_udf
from salesmart.session import stored

# An item excerpt has one word per bit of a uint64 and is compared with a document region twice
# as long.
EXCERPT_WORDS = 64
REGION_WORDS = 2 * EXCERPT_WORDS

MIN_ITEM_WORDS = 5
MIN_COMMON_WORDS = 8
CLOSING_WORDS = 4

_PASSAGE_BATCH_SIZE = 4096
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1024

_LEAKS_TYPE = "array<struct<overlap: double, cosine: double, item_id: long, answer_found: boolean>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Attributes:
        min_overlap: The minimum fraction of an item's excerpt that must match to count as a leak.
            It applies both to the longest common subsequence and to the IDF weight of the words
            matched in any order, so that frequent words alone cannot trigger a match.
        min_overlap_with_answer: The lower threshold used when the answer is also found.
        min_cosine: The minimum cosine similarity of a candidate, relative to that of an exact copy.
        rank: The number of dimensions in the latent space.
        context_terms: The number of most frequent corpus terms added to the benchmark's vocabulary.
        block_bytes: The approximate size of the benchmark text that shares one latent space.
        scan_bytes: The per-task memory budget for block indexes that share a scan. Affects only
            performance.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_cosine: float = 0.35
    rank: int = 256
    context_terms: int = 2048
    block_bytes: int = 512 << 10
    scan_bytes: int = 256 << 20


def common_subsequence_lengths(matches: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence (LCS) length for each n x 64 boolean match matrix.

    Uses the bit-parallel recurrence of Hyyrö (2004): each row of the dynamic programming table
    is encoded as one integer, whose zero bits mark where the row's value increases.
    """
    masks = np.packbits(matches, axis=2, bitorder="little").view("<u8")[:, :, 0]
    row_bits = np.full(len(matches), ~np.uint64(0))
    for mask in masks.T[masks.any(axis=0)]:
        match_bits = row_bits & mask
        row_bits = (row_bits + match_bits) | (row_bits - match_bits)
    return np.bitwise_count(~row_bits).astype(np.int64)


def _word_windows(
    passages: Passages, text_indices: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` word hashes per text, starting at its offset and zero-padded outside it."""
    starts = passages.bounds[text_indices, None]
    ends = passages.bounds[text_indices + 1, None]
    indices = starts + offsets[:, None] + np.arange(width)
    return passages.words.take(indices, mode="clip") * (
        (indices >= starts) & (indices < ends)
    )


def _encode_words(passages: Passages, text_idx: int, span: slice) -> bytes:
    """Encode a slice of a text's word hashes as bytes, for substring search with ``in``."""
    return passages.words[passages.bounds[text_idx] : passages.bounds[text_idx + 1]][
        span
    ].tobytes()


class BenchmarkIndex:
    """An in-memory search index over one block of benchmark items, for use within a task."""

    def __init__(
        self,
        items: pa.Table,
        item_passages: Passages,
        space: LatentSpace,
        search: LeakSearchConfig,
    ) -> None:
        self.space, self.search = space, search
        self.item_ids = items["item_id"].combine_chunks()
        self.item_of = item_passages.text
        self.item_words = np.diff(item_passages.bounds)
        answer_passages = Passages(items["answer"].combine_chunks())
        self.answers = [
            _encode_words(answer_passages, item_idx, slice(None))
            or _encode_words(item_passages, item_idx, slice(-CLOSING_WORDS, None))
            for item_idx in range(len(items))
        ]

        word_counts = self.item_words[item_passages.text]
        coordinates = space.project(item_passages)
        norms = np.maximum(np.linalg.norm(coordinates, axis=1), 1e-6)
        self.directions = np.ascontiguousarray((coordinates / norms[:, None]).T)
        # A short passage shares its window with other words, which lowers the cosine similarity
        # even for an exact copy.
        fill_ratios = (
            np.minimum(word_counts - item_passages.offset, PASSAGE_WORDS)
            / PASSAGE_WORDS
        )
        exact_copy_cosines = norms * np.sqrt(fill_ratios)
        thresholds = np.where(
            word_counts >= MIN_ITEM_WORDS,
            search.min_cosine * exact_copy_cosines,
            np.inf,
        )
        self.min_cosines = thresholds.astype(np.float32)

        excerpt_starts = np.minimum(
            item_passages.offset - STRIDE, word_counts - EXCERPT_WORDS
        ).clip(min=0)
        self.leads = (
            item_passages.offset - excerpt_starts + (REGION_WORDS - EXCERPT_WORDS) // 2
        )
        self.excerpts = _word_windows(
            item_passages, item_passages.text, excerpt_starts, EXCERPT_WORDS
        )

    @property
    def nbytes(self) -> int:
        """The total size of the index's NumPy arrays, in bytes."""
        fields = [*vars(self).values(), *vars(self.space).values()]
        return sum(field.nbytes for field in fields if isinstance(field, np.ndarray))

    def candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (document passage, benchmark passage, cosine) that meet the threshold.

        Passages are given by index. The cosine similarity is between the document passage's TF-IDF
        vector and the benchmark passage's latent approximation.
        """
        step = min(_PASSAGE_BATCH_SIZE, _COSINE_BATCH_SIZE // len(self.item_of) + 1)
        for start in range(0, len(passages), step):
            cosines = (
                self.space.project(passages, slice(start, start + step))
                @ self.directions
            )
            hits = np.flatnonzero(cosines >= self.min_cosines)
            for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                rows, cols = divmod(
                    hits[offset : offset + _CANDIDATE_BATCH_SIZE], cosines.shape[1]
                )
                yield start + rows, cols, cosines[rows, cols]

    def overlaps(
        self,
        passages: Passages,
        doc_passage_ids: np.ndarray,
        item_passage_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the overlap ratio for each pair of document passage and benchmark passage."""
        excerpts = self.excerpts[item_passage_ids]
        starts = passages.offset[doc_passage_ids] - self.leads[item_passage_ids]
        regions = _word_windows(
            passages, passages.text[doc_passage_ids], starts, REGION_WORDS
        )
        matches = (regions[:, :, None] == excerpts[:, None, :]) & (excerpts != 0)[
            :, None, :
        ]
        lcs_lengths = common_subsequence_lengths(matches)
        lengths = np.count_nonzero(excerpts, axis=1)
        weights = self.space.idf.take(to_term_ids(excerpts)).astype(np.float64)
        idf_overlap = (weights * matches.any(axis=1)).sum(axis=1) / weights.sum(axis=1)
        meets_min_length = lcs_lengths >= np.minimum(lengths, MIN_COMMON_WORDS)
        return np.minimum(lcs_lengths / lengths, idf_overlap) * meets_min_length

    def _answer_is_near(
        self, passages: Passages, passage_id: int, item_idx: int
    ) -> bool:
        offset = passages.offset[passage_id]
        radius = self.item_words[item_idx] + REGION_WORDS
        window = slice(max(0, offset - radius), offset + radius)
        context = _encode_words(passages, passages.text[passage_id], window)
        return self.answers[item_idx] in context

    def leaks_in(self, passages: Passages) -> tuple[np.ndarray, pa.StructArray]:
        """Return the text index and the best match for each pair of text and leaked item."""
        search = self.search
        overlap_cutoff = min(search.min_overlap, search.min_overlap_with_answer)
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for doc_passage_ids, item_passage_ids, cosines in self.candidates(passages):
            overlaps = self.overlaps(passages, doc_passage_ids, item_passage_ids)
            for i in np.flatnonzero(overlaps >= overlap_cutoff):
                text_idx = passages.text[doc_passage_ids[i]]
                item_idx = self.item_of[item_passage_ids[i]]
                answer_found = self._answer_is_near(
                    passages, doc_passage_ids[i], item_idx
                )
                if answer_found or overlaps[i] >= search.min_overlap:
                    scores = overlaps[i], round(float(cosines[i]), 3), answer_found
                    best[text_idx, item_idx] = max(
                        scores, best.get((text_idx, item_idx), scores)
                    )
        rows = np.array([(*key, *best[key]) for key in sorted(best)]).reshape(-1, 5)
        text_idx, item_idx, overlap, cosine, answer_found = np.ascontiguousarray(rows.T)
        return text_idx, struct_array(
            overlap=overlap,
            cosine=cosine,
            item_id=self.item_ids.take(item_idx.astype(np.int64)),
            answer_found=answer_found > 0,
        )


def _find_batch_leaks(
    texts: pa.Array, indexes: Sequence[BenchmarkIndex]
) -> pa.ListArray:
    """Return each text's leaks across all indexes, splitting the texts into passages only once."""
    passages = Passages(texts)
    indices_by_block, leaks = zip(
        *(index.leaks_in(passages) for index in indexes), strict=True
    )
    text_indices = np.concatenate(indices_by_block)
    order = text_indices.argsort(kind="stable")
    bounds = text_indices[order].searchsorted(np.arange(len(texts) + 1))
    return list_array(bounds, pa.concat_arrays(leaks).take(order))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "text", "answer")) + 8
    block_count = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    for i in range(block_count):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(block_count)) == i
        ).toArrow()
        yield block.sort_by([(name, "ascending") for name in block.column_names])


def iter_benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[BenchmarkIndex]:
    """Lazily build an index for each benchmark block, skipping blocks with no words."""
    statistics = compute_term_statistics(docs)
    for items in _iter_benchmark_blocks(benchmark, search.block_bytes):
        passages = Passages(items["text"].combine_chunks())
        if len(passages):
            space = fit_latent_space(
                passages, docs, statistics, search.rank, search.context_terms
            )
            yield BenchmarkIndex(items, passages, space, search)


def _group_indexes_by_scan(
    indexes: Iterable[BenchmarkIndex], scan_bytes: int
) -> Iterator[list[BenchmarkIndex]]:
    group: list[BenchmarkIndex] = []
    for index in indexes:
        if group and sum(member.nbytes for member in group) + index.nbytes > scan_bytes:
            yield group
            group = []
        group.append(index)
    if group:
        yield group


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return a materialized DataFrame with one row per document and leaked benchmark item.

    Each row has the document's ``doc_id`` and ``row_key``, the ``item_id``, and the ``overlap``,
    ``cosine`` and ``answer_found`` of the best match. Case and punctuation are ignored. Null items
    never match. Nor do items under five words, which would cause too many false positives.

    Args:
        benchmark: A table of ``item_id``, ``text`` and optionally ``answer``. An item without an
            answer is treated as a completion task, whose answer is its last four words.
    """

    def explode_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        with_leaks = df.select(
            "doc_id", row_key().alias("row_key"), leaks.alias("leaks")
        )
        return with_leaks.select("doc_id", "row_key", F.inline("leaks"))

    def scan_corpus(indexes: Sequence[BenchmarkIndex]) -> DataFrame:
        leaks_udf = make_text_udf(
            partial(_find_batch_leaks, indexes=indexes), _LEAKS_TYPE
        )
        return stored(explode_leaks(docs, leaks_udf("text")), "leaks")

    groups = _group_indexes_by_scan(
        iter_benchmark_indexes(docs, benchmark, search), search.scan_bytes
    )
    leak_dfs = map(scan_corpus, groups)
    return reduce(
        DataFrame.union,
        leak_dfs,
        explode_leaks(docs.limit(0), F.array().cast(_LEAKS_TYPE)),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    The other columns describe its top-scoring leak from ``find_leaks``, and are null if it is clean.
    """
    match_cols = ["overlap", "cosine", "item_id", "answer_found"]
    by_document = (
        find_leaks(docs, benchmark, search)
        .distinct()
        .groupBy(F.col("row_key").alias("key"))
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct(*match_cols)).alias("strongest"),
        )
    )
    doc_keys = docs.select("doc_id", row_key().alias("row_key"))
    return salted_lookup_join(doc_keys, F.col("row_key"), by_document).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "strongest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving the input schema."""
    return filter_by_row_keys(docs, find_leaks(docs, benchmark, search), "anti")
