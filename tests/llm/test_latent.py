import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import decontamination, latent
from salesmart.llm.decontamination import LeakSearchConfig
from salesmart.session import create_small_dataframe
from tests.llm import corpus

# The vocabulary is small enough for the random projection to span it, making the SVD exact.
WORDS = [f"word{i}" for i in range(16)]
RANK = 4


def generate_texts(count, seed):
    rng = random.Random(seed)
    weights = range(1, len(WORDS) + 1)
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(5, 90)))
        for _ in range(count)
    ]


def build_indexes(spark, documents, items, **overrides):
    docs = corpus.create_documents_df(spark, list(enumerate(documents)))
    benchmark = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    return list(
        decontamination.iter_benchmark_indexes(
            docs, benchmark, LeakSearchConfig(rank=RANK, **overrides)
        )
    )


def assert_fitted_on(space, documents, items):
    vocabulary = np.unique(latent.Passages(pa.array(WORDS)).strides)[1:]

    def compute_normalized_tfidf(texts):
        terms = latent.Passages(pa.array(texts)).terms()
        rows = (terms[:, :, None] == vocabulary).sum(axis=1) * space.idf[vocabulary]
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    item_tfidf = compute_normalized_tfidf(items)
    corpus_tfidf = compute_normalized_tfidf(documents)
    matrix = np.vstack(
        [item_tfidf, corpus_tfidf * np.sqrt(len(item_tfidf) / len(corpus_tfidf))]
    )
    exact = np.linalg.svd(matrix, full_matrices=False).Vh[:RANK].T
    fitted = space.term_vectors[space.row_of[vocabulary]] / space.idf[vocabulary, None]
    assert fitted @ fitted.T == pytest.approx(exact @ exact.T, abs=1e-3)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    long_text = " ".join(generate_texts(3500, 1))
    documents = [*generate_texts(8000, 2), long_text, None, ""]
    items = generate_texts(10, 3)
    (index,) = build_indexes(spark, documents, items)
    assert_fitted_on(index.space, documents, items)


def test_corpus_gram_product_matches_dense_computation(spark):
    documents = [*generate_texts(300, 4), None, "", "unheard of"]
    docs = corpus.create_documents_df(spark, list(enumerate(documents)))
    statistics = latent.compute_term_statistics(docs)
    vocabulary = np.unique(latent.Passages(pa.array(WORDS[:12])).strides)
    terms = latent.Passages(pa.array(documents)).terms()
    dense = (terms[:, :, None] == vocabulary).sum(axis=1) * statistics.idf[vocabulary]
    dense /= latent.tfidf_norms(terms, statistics.idf)[:, None]
    basis = np.random.default_rng(0).normal(size=(len(vocabulary), 5))
    matrix = latent.CorpusMatrix(docs, statistics, vocabulary, weight=0.5)
    assert statistics.passages == len(dense)
    assert matrix.gram_times(basis) == pytest.approx(
        dense.T @ dense @ basis / 2, abs=1e-3
    )


def test_each_benchmark_block_is_fitted_on_full_corpus(spark):
    documents = generate_texts(9000, 5) + generate_texts(2, 6) * 500
    items = generate_texts(12, 7)
    indexes = build_indexes(spark, documents, items, block_bytes=len("".join(items)))
    assert len(indexes) == 2
    for index in indexes:
        assert_fitted_on(
            index.space, documents, [items[n] for n in index.item_ids.to_pylist()]
        )
