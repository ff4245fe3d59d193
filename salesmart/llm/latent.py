"""Latent semantic analysis of TF-IDF passages using a distributed randomized SVD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    lengths_to_offsets,
    matrix_to_list_array,
    owners,
    concat_ranges,
    unpack_list_array,
)
from salesmart.llm.frames import sum_arrays
from salesmart.llm.text import TextBuffer, is_combining_mark, lower_case, iter_slices
from salesmart.session import stored

# Passages are sliding windows of words, two strides long and one stride apart.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Words are hashed into this many buckets to bound all per-term arrays. Term 0 is padding.
NUM_TERM_BUCKETS = 1 << 18

OVERSAMPLING = 16
POWER_ITERATIONS = 1
PASSAGES_PER_TASK = 8192

# Each task emits one matrix regardless of input size; target this many passages to amortize it.
PASSAGES_PER_SUM = 1 << 18

_PASSAGE_BATCH_SIZE = 8192


def _normalize_char(character: str) -> str:
    return (
        lower_case(character)
        if character.isalnum() or is_combining_mark(character)
        else " "
    )


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (word_hashes & np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32),
        word_hashes != 0,
    )


class Passages:
    """Overlapping passages for a batch of texts. Any text containing a word yields at least one.

    Words are lowercased runs of letters and digits. Term frequency is the number of a passage's
    two strides that contain the term, so a heavily repeated word cannot dominate the vector.

    Attributes:
        words: Hashes of all words, with per-text offsets in ``bounds``.
        strides: Distinct term ids of each stride, padded with zeros.
        text, offset, first_stride: Text index, word offset and first stride of each passage.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words, (_, _, self.bounds) = TextBuffer(texts).hashed_words(
            _normalize_char
        )
        word_counts = np.diff(self.bounds)
        passage_counts = np.where(
            word_counts > 0, np.maximum((word_counts - 1) // STRIDE, 1), 0
        )
        stride_offsets = lengths_to_offsets(passage_counts + (word_counts > 0))
        self.strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
        self.strides.reshape(-1)[
            concat_ranges(stride_offsets[:-1] * STRIDE, word_counts)
        ] = to_term_ids(self.words)
        self.strides.sort(axis=1)
        self.strides[:, 1:] *= self.strides[:, 1:] != self.strides[:, :-1]
        self.text = owners(passage_counts)
        self.offset = concat_ranges(0, passage_counts) * STRIDE
        self.first_stride = concat_ranges(stride_offsets[:-1], passage_counts)

    def __len__(self) -> int:
        return len(self.text)

    def terms(self, selection: slice = slice(None)) -> np.ndarray:
        """Return a sorted row of term ids per passage, each repeated by its term frequency."""
        first_stride = self.first_stride[selection]
        return np.sort(
            np.hstack([self.strides[first_stride], self.strides[first_stride + 1]]),
            axis=1,
        )


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's TF-IDF L2 norm. A term occurring twice contributes ``4 * idf**2``."""
    squared_idf = idf.take(terms) ** 2
    cross_terms = squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])
    return np.sqrt(squared_idf.sum(axis=1) + 2 * cross_terms.sum(axis=1))


@dataclass(frozen=True, eq=False)
class TermStatistics:
    """The passage count of a corpus and each term's IDF, computed over strides."""

    passages: int
    idf: np.ndarray


def compute_term_statistics(docs: DataFrame) -> TermStatistics:
    """Compute the passage count and IDF weights from the full text of every document."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        counts = np.zeros(NUM_TERM_BUCKETS + 2, np.int64)
        for rows in iter_slices(batch["text"]):
            passages = Passages(batch["text"][rows])
            np.add.at(counts, passages.strides.reshape(-1), 1)
            counts[NUM_TERM_BUCKETS:] += len(passages.strides), len(passages)
        yield counts

    counts, (n_strides, n_passages) = np.split(
        sum_arrays(docs.select("text"), count_terms, (NUM_TERM_BUCKETS + 2,)), [-2]
    )
    idf = 1 + np.log((1 + n_strides) / (1 + counts))
    idf[0] = 0
    return TermStatistics(int(n_passages), idf.astype(np.float32))


def _row_sums(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``, in cache-sized chunks."""
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    chunk_size = max(1, 512 // indices.shape[1])
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        vectors.take(indices[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


def _add_by_term(totals: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each vector into ``totals`` for every nonzero term in its row of ``terms``.

    Each term's occurrences are split into runs with power-of-two lengths, so all runs of the same
    length can be summed together. This is many times faster than ``np.add.at``.
    """
    flat_terms = terms.reshape(-1).astype(np.min_scalar_type(len(totals)))
    source_rows = flat_terms.argsort(kind="stable") // terms.shape[1]
    counts = np.bincount(flat_terms)
    starts = lengths_to_offsets(counts)[:-1]
    counts[0] = 0
    for length in 1 << np.arange(int(counts.max()).bit_length()):
        term_ids = np.flatnonzero(counts & length)
        totals[term_ids] += _row_sums(
            vectors, source_rows[starts[term_ids, None] + np.arange(length)]
        )
        starts[term_ids] += length


@dataclass(frozen=True, eq=False)
class CorpusMatrix:
    """The TF-IDF matrix ``A``, with one row per passage in the corpus.

    The matrix is never materialized: each product requires one scan of the texts.

    Attributes:
        vocabulary: Sorted term ids of the columns, starting with term 0.
        weight: Weight of each passage in ``A^T A``.
    """

    docs: DataFrame
    statistics: TermStatistics
    vocabulary: np.ndarray
    weight: float

    def _space(self, basis: np.ndarray) -> LatentSpace:
        return LatentSpace.along(basis, self.vocabulary, self.statistics.idf)

    def _texts(self) -> DataFrame:
        n_passages = self.statistics.passages
        parallelism = self.docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = parallelism * (n_passages // (parallelism * PASSAGES_PER_SUM) + 1)
        return self.docs.select("text").coalesce(
            min(n_tasks, n_passages // PASSAGES_PER_TASK + 1)
        )

    def gram_times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply the weighted Gram matrix ``A^T A`` by ``basis``."""
        space, shape = self._space(basis), basis.shape

        def multiply_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            totals = np.zeros(shape, np.float32)
            for passages, selection in _iter_passage_batches(batch["text"]):
                space.add_projected_back(totals, passages, selection)
            yield totals

        idf = self.statistics.idf[self.vocabulary, None]
        return sum_arrays(self._texts(), multiply_batch, shape) * idf * self.weight

    def gram_within(self, basis: np.ndarray) -> np.ndarray:
        """Project the weighted Gram matrix ``A^T A`` onto ``basis``."""
        space = self._space(basis)

        def compute_partial_grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for passages, selection in _iter_passage_batches(batch["text"]):
                coordinates = space.project(passages, selection)
                yield coordinates.T @ coordinates

        return (
            sum_arrays(self._texts(), compute_partial_grams, (basis.shape[1],) * 2)
            * self.weight
        )


def _iter_passage_batches(texts: pa.Array) -> Iterator[tuple[Passages, slice]]:
    """Yield all passages of the texts in batches of bounded size."""
    for rows in iter_slices(texts):
        passages = Passages(texts[rows])
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            yield passages, slice(start, start + _PASSAGE_BATCH_SIZE)


def randomized_svd(
    rows: DataFrame, n_columns: int, rank: int, corpus: CorpusMatrix | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of a sparse matrix ``A``.

    Follows Halko, Martinsson and Tropp (2011): power iteration on a random basis with ``A^T A``
    approximates the leading subspace, and the reduced problem is solved exactly. Products are
    aggregated on the cluster; only matrices of ``n_columns`` by roughly ``rank`` are collected.

    Args:
        rows: Sparse rows as ``columns`` and ``values`` arrays, all of the same length.
        corpus: Additional rows of the matrix.
    """

    def multiply_gram(basis: np.ndarray) -> np.ndarray:
        basis_vectors = np.ascontiguousarray(basis.T, np.float32)

        def multiply_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            columns = unpack_list_array(batch["columns"])[0].astype(np.intp)
            values = unpack_list_array(batch["values"])[0].reshape(len(batch), -1)
            products = np.empty_like(basis_vectors)
            for product, vector in zip(products, basis_vectors, strict=True):
                projections = np.einsum(
                    "ij,ij->i", vector[columns].reshape(values.shape), values
                )
                product[:] = np.bincount(
                    columns, (values * projections[:, None]).ravel(), n_columns
                )
            yield products

        return sum_arrays(rows, multiply_batch, basis_vectors.shape, np.float32).T

    shape = n_columns, min(rank + OVERSAMPLING, n_columns)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(
            multiply_gram(basis) + (corpus.gram_times(basis) if corpus else 0)
        ).Q
    projected_gram = basis.T @ multiply_gram(basis) + (
        corpus.gram_within(basis) if corpus else 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(projected_gram)
    top_indices = np.flatnonzero(eigenvalues > eigenvalues[-1] * 1e-6)[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each term id to its vocabulary index, or 0 if it is out of vocabulary."""
    term_to_row = np.zeros(NUM_TERM_BUCKETS, np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))
    return term_to_row


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Projects passages onto the leading singular vectors.

    Attributes:
        row_of: Each term's row in ``term_vectors``. Unknown terms map to row 0, a zero vector.
        term_vectors: Term coordinates, premultiplied by ``idf``.
    """

    idf: np.ndarray
    row_of: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def along(
        cls, basis: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray
    ) -> LatentSpace:
        """Build a latent space from a basis with one row per vocabulary term."""
        term_vectors = np.ascontiguousarray(basis * idf[vocabulary, None], np.float32)
        return cls(idf, _build_vocabulary_index(vocabulary), term_vectors)

    def _unscaled(self, passages: Passages, selection: slice) -> tuple[np.ndarray, ...]:
        """Return term rows per stride, relative first-stride indices and unnormalized projections."""
        first_stride = passages.first_stride[selection]
        term_rows = self.row_of.take(
            passages.strides[first_stride[0] : first_stride[-1] + 2]
        )
        stride_vectors = _row_sums(self.term_vectors, term_rows)
        first_stride = first_stride - first_stride[0]
        return (
            term_rows,
            first_stride,
            _row_sums(stride_vectors, first_stride[:, None] + [0, 1]),
        )

    def project(self, passages: Passages, selection: slice = slice(None)) -> np.ndarray:
        """Project the L2-normalized TF-IDF vectors of one or more passages into the space."""
        _, _, coordinates = self._unscaled(passages, selection)
        coordinates /= tfidf_norms(passages.terms(selection), self.idf)[:, None]
        return coordinates

    def add_projected_back(
        self, totals: np.ndarray, passages: Passages, selection: slice
    ) -> None:
        """Add each passage's projection, divided by its TF-IDF norm, to the totals of its terms."""
        term_rows, first_stride, coordinates = self._unscaled(passages, selection)
        coordinates /= tfidf_norms(passages.terms(selection), self.idf)[:, None] ** 2
        stride_vectors = np.zeros((len(term_rows), totals.shape[1]), np.float32)
        stride_vectors[first_stride + 1] = coordinates
        stride_vectors[:-1] += stride_vectors[1:]
        _add_by_term(totals, term_rows, stride_vectors)


def fit_latent_space(
    queries: Passages,
    docs: DataFrame,
    statistics: TermStatistics,
    rank: int,
    context_terms: int,
) -> LatentSpace:
    """Fit a latent space by jointly factorizing the query passages and all corpus passages.

    The corpus provides term co-occurrence. It is downweighted so its total weight is at most that
    of the query passages, whose rare terms would otherwise be lost from the leading components.

    Args:
        statistics: The result of ``compute_term_statistics`` for ``docs``.
        context_terms: Number of most frequent corpus terms to add to the query vocabulary.
    """
    query_terms, idf = queries.terms(), statistics.idf
    vocabulary = np.union1d(
        query_terms, idf.argsort(kind="stable")[: context_terms + 1]
    )
    term_to_row = _build_vocabulary_index(vocabulary)

    def to_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = unpack_list_array(batch["terms"])[0].reshape(-1, PASSAGE_WORDS)
            values = matrix_to_list_array(
                idf.take(terms) / tfidf_norms(terms, idf)[:, None]
            )
            yield pa.record_batch(
                {
                    "columns": matrix_to_list_array(term_to_row.take(terms)),
                    "values": values,
                }
            )

    query_rows = (
        docs.sparkSession.createDataFrame(
            pa.table({"terms": matrix_to_list_array(query_terms)})
        )
        .repartition(len(query_terms) // PASSAGES_PER_TASK + 1)
        .mapInArrow(to_sparse_rows, "columns array<int>, values array<float>")
    )
    weight = min(1.0, len(query_terms) / max(statistics.passages, 1))
    corpus = CorpusMatrix(docs, statistics, vocabulary, weight)
    _, components = randomized_svd(
        stored(query_rows, "tf-idf-rows"), len(vocabulary), rank, corpus
    )
    return LatentSpace.along(components, vocabulary, idf)
