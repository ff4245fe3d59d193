"""Tests for the CLI, with commands covering the lifecycle of a warehouse."""

import csv
import shlex
import subprocess
import sys
from pathlib import Path

import pytest
from salesmart.jobs import cli

LIFECYCLE_COMMANDS = """
init-warehouse --database life_cycle
seed-master-data --delivery {data}/csv_records.parquet
bootstrap-warehouse --delivery {data}/csv_records.parquet
load-bronze --delivery {data}/csv_records.parquet --load bootstrap
insert-if-absent --delivery {data}/csv_records.parquet --dataset sellers
write-relational-store --url {database} --user APP --constrained
stream-to-bronze --messages {data}/order_messages.parquet --batch-size 1
stream-to-constrained --messages {data}/order_messages.parquet --partitions 3
dual-sink --messages {data}/order_messages.parquet --end-of-log
compact-warehouse
replay-dead-letters
schema-drift --messages {data}/order_messages.parquet
consumer-lag --messages {data}/order_messages.parquet
check-messages --messages {data}/order_messages.parquet
quality-gate
split-orphans
bronze-to-silver --deduplicate
silver-to-gold
refresh-warehouse --gate
stream-to-fact --messages {data}/order_messages.parquet
refresh-dimensions
events-to-dashboard --messages {data}/order_messages.parquet
stream-payment-alerts --messages {data}/order_messages.parquet --renew-norms
stream-hourly-orders --orders {data}/shop_orders.parquet
stream-daily-revenue --orders {data}/shop_orders.parquet --payments {data}/order_payments.parquet
stream-rfm-features --orders {data}/shop_orders.parquet
publish-events --before 2024-07-01
export-in-batches --orders 20 --saves 2
incremental-extract
summarize-sales
train-forecaster
forecast-revenue
linear-forecast
publish-forecast --run-time 2025-09-01T06:00
train-segmentation
assign-segments
segment-customers --segments 3
publish-segments
train-detector
score-anomalies
zscore-anomalies
flag-suspicious-orders
publish-anomalies
retrain-models --run-time 2025-09-08T06:00
report sales-kpis
report top-categories --since 2024-01-01 --until 2024-12-31
report monthly-trend --from-summary
sql "SELECT * FROM dead_letters" --show 1
""".strip().splitlines()


def read_output_rows(output_dir):
    contents = (path.read_text(encoding="utf-8") for path in output_dir.glob("*.csv"))
    return [
        row
        for text in contents
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_lifecycle_commands_cover_every_job():
    assert {command.split()[0] for command in LIFECYCLE_COMMANDS} == {
        job.name for job in cli.JOBS
    }


def test_package_runs_as_main_module():
    command = [sys.executable, "-m", "salesmart", "train-detector", "--help"]
    help_text = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True
    )
    assert "--warehouse" in help_text
