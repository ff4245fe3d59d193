"""Generate edge-case variants of a data directory. All data quality issues are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.datasets import ALL_DATASETS, TRANSLATION
from tests.support import TABLE_NAMES

DIRTY_DATASETS = {
    dataset.name: dataset for dataset in ALL_DATASETS if dataset is not TRANSLATION
}


def _rewrite(source_dir, target_dir, transform):
    for name in TABLE_NAMES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = transform(name, table.to_pylist())
        table_dir = Path(target_dir, f"{name}.parquet")
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    """Write empty tables with the same schemas as the source tables."""
    return _rewrite(source_dir, target_dir, lambda name, rows: [])


def write_dirty_tables(source_dir, target_dir):
    """Write randomly ordered tables with many nulls, duplicate rows, and duplicate keys with conflicting values."""
    rng = random.Random(0)

    def corrupt_rows(name, rows):
        if dataset := DIRTY_DATASETS.get(name):
            rows += [
                rng.choice(rows) | {column: row[column] for column in dataset.key}
                for row in rows[::5]
            ]
            for row in rows:
                row.update(
                    {
                        c: None
                        for c in row
                        if c not in dataset.key and rng.random() < 0.1
                    }
                )
            rows += rows[::7]
        rng.shuffle(rows)
        return rows

    return _rewrite(source_dir, target_dir, corrupt_rows)
