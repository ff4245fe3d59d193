"""The whole-table queries and the pipeline, on the smallest data folder and on odd tables."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesmart.llm import queries
from salesmart.llm.pii.patterns import find_pattern_spans
from salesmart.session import stored
from tests.llm import corpus
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = (
    queries.jaccard_join,
    queries.near_duplicate_embeddings,
    queries.url_verdicts,
)
QUERIES_WITHOUT_SQL = (
    queries.benchmark_contamination,
    queries.shard_documents,
    queries.language_id,
    queries.quality_scores,
    queries.deduplicate_lines,
    queries.personal_data,
    queries.mix_sources,
)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def find_contaminated_ids(docs, data_dir):
    items = [item.lower() for item in table(data_dir, "benchmark")["text"].to_pylist()]
    texts = ((doc["doc_id"], (doc["text"] or "").lower()) for doc in docs)
    return {doc_id for doc_id, text in texts if any(item in text for item in items)}


@pytest.fixture(scope="module")
def runs(spark, small_data_dir):
    def rows_of(query):
        return query(spark, small_data_dir).collect()

    return corpus.run_concurrently(
        **{query.__name__: partial(rows_of, query) for query in QUERIES_WITHOUT_SQL},
        **{
            q.__name__: partial(assert_matches_sql, spark, q, small_data_dir)
            for q in QUERIES_WITH_SQL
        },
    )


@pytest.fixture(scope="module")
def docs(small_data_dir):
    return {
        doc["doc_id"]: doc for doc in table(small_data_dir, "documents").to_pylist()
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_its_sql(runs, query):
    runs[query.__name__].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_returns_every_document_once(runs, docs, query):
    assert sorted(row.doc_id for row in runs[query.__name__].result()) == sorted(docs)


def test_contaminated_documents_are_those_with_an_item(runs, docs, small_data_dir):
    found = {
        row.doc_id
        for row in runs["benchmark_contamination"].result()
        if row.contaminated
    }
    assert found and found == find_contaminated_ids(docs.values(), small_data_dir)


def test_all_shards_are_used_and_texts_arrive_intact(runs, docs):
    rows = runs["shard_documents"].result()
    assert {row.shard for row in rows} == set(range(queries.SHARDS))
    assert all(
        row.text_crc32 == zlib.crc32(docs[row.doc_id]["text"].encode()) for row in rows
    )


def test_held_out_languages(runs, docs):
    rows = runs["language_id"].result()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    right = [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
    assert sum(right) >= 0.97 * len(right)


def test_held_out_quality(runs, small_data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in table(small_data_dir, "labels").to_pylist()
    }
    held_out = [row for row in runs["quality_scores"].result() if row.held_out]
    right = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(right) >= 0.9 * len(right) > 0


def test_the_digest_covers_the_spans_of_the_patterns(runs, docs):
    for row in runs["personal_data"].result():
        spans = find_pattern_spans(docs[row.doc_id]["text"])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.spans.startswith(listed) and row.n_email == listed.count("email")


def test_the_targets_of_the_mix_add_up_to_the_corpus(runs):
    rows = runs["mix_sources"].result()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(
        abs(row.copies - row.rate) < 1 and row.taken <= 3 * row.size for row in rows
    )


@pytest.fixture(scope="module")
def pipelines(spark, small_data_dir, tmp_path_factory):
    def stage_by_stage():
        given = table(small_data_dir, "documents")
        rows = given.to_pylist()
        odd = [{}, {"doc_id": 900, "text": ""}, {**rows[1], "doc_id": None}, *rows[:20]]
        odd.append({"doc_id": 901, "text": " ".join(row["text"] for row in rows)})
        docs = spark.createDataFrame(pa.Table.from_pylist(rows + odd, given.schema))
        docs = corpus.with_conflicting_columns(docs.coalesce(2))
        results = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, small_data_dir), name)
            results[name] = docs.collect()
        return results

    def on_empty_tables():
        for name in ("documents", "labels", "benchmark"):
            pq.write_table(
                table(small_data_dir, name).slice(0, 0), empty / f"{name}.parquet"
            )
        return corpus_pipeline.run(spark, str(empty)).collect()

    empty = tmp_path_factory.mktemp("no-corpus")
    return corpus.run_concurrently(odd=stage_by_stage, empty=on_empty_tables)


def test_each_stage_of_the_pipeline_takes_effect(pipelines, small_data_dir):
    results = pipelines["odd"].result()
    ids = (Counter(row.doc_id for row in rows) for rows in results.values())
    good, distinct, clean, mixed, sharded = ids
    labels = table(small_data_dir, "labels").to_pylist()
    assert sum(
        (row["doc_id"] in good) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)
    assert distinct < good
    assert max(Counter(row.text for row in results["near_duplicates"]).values()) == 1
    assert (
        set(distinct - clean)
        == find_contaminated_ids(results["near_duplicates"], small_data_dir)
        != set()
    )
    assert set(mixed) < set(clean) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed
    assert (
        len({(row.shard, row.position) for row in results["sharding"]})
        == sharded.total()
    )


def test_all_stages_but_the_last_keep_the_columns(pipelines, small_data_dir):
    *earlier, last = pipelines["odd"].result().values()
    columns = [
        *table(small_data_dir, "documents").column_names,
        *corpus.CONFLICTING_COLUMNS,
    ]
    assert all(list(rows[0].asDict()) == columns for rows in earlier)
    corpus.assert_conflicting_columns_preserved(last)


def test_the_pipeline_on_empty_tables(pipelines):
    assert pipelines["empty"].result() == []
