"""Smoke tests for every CLI job on a small dataset. The email address is fictitious."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.llm import cli
from tests.llm import corpus

FIRST = corpus.generate_text(60, 1)
SECOND = corpus.generate_text(60, 2)
JUNK = "$$$ a@b.c $$$ $$$"
TABLES = {
    "rows": {
        "doc_id": [1, 2, 3, 4],
        "text": [FIRST, FIRST, SECOND, JUNK],
        "lang": ["xx"] * 4,
        "source": ["a", "a", "b", "c"],
        "url": ["http://ok.test/", "http://ok.test/x", "http://bad.test/", None],
        "vec_id": [1, 2, 3, 4],
        "embedding": [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], None],
    },
    "rules": {"host": ["bad.test"], "path": [""], "verdict": ["block"]},
    "labels": {"doc_id": [1, 3, 4], "quality": [1, 1, 0]},
    "benchmark": {"item_id": [1], "text": [SECOND]},
    "weights": {"source": ["b"], "weight": [1]},
}

# Job name -> (CLI options, output column, expected values in any order).
CASES = {
    "filter-urls": ("--rules {}/rules", "doc_id", [1, 2, 4]),
    "identify-languages": ("", "lang_pred", ["xx"] * 4),
    "keep-good": ("--labels {}/labels", "doc_id", [1, 2, 3]),
    "redact": ("", "text", [FIRST, FIRST, SECOND, "$$$ [EMAIL] $$$ $$$"]),
    "deduplicate-lines": ("", "text", [FIRST, "", SECOND, JUNK]),
    "drop-near-duplicates": ("--threshold 0.9", "doc_id", [1, 3, 4]),
    "group-vectors": ("--within lang", "component_id", [1, 1, 3, 4]),
    "decontaminate": ("--benchmark {}/benchmark", "doc_id", [1, 2, 4]),
    "mix": ("--weights {}/weights --total-words 120", "doc_id", [3, 3]),
    "shard": ("--shards 4 --slot-maps {}/maps", "shard", [0, 1, 2, 3]),
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    def run_job(job):
        options, column, _ = CASES[job]
        argv = [
            job,
            f"{data_dir}/rows",
            f"{data_dir}/{job}",
            *options.format(data_dir).split(),
        ]
        cli.run(spark, cli.parse_arguments(argv))
        return pq.read_table(data_dir / job)[column].to_pylist()

    data_dir = tmp_path_factory.mktemp("corpus-jobs")
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), data_dir / name)
    return corpus.run_concurrently(**{job: partial(run_job, job) for job in CASES})


@pytest.mark.parametrize("job", [job.__name__.replace("_", "-") for job in cli.JOBS])
def test_job_writes_expected_output(runs, job):
    assert sorted(runs[job].result()) == sorted(CASES[job][2])
