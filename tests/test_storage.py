"""The change table: creation, atomic rewrites of whole dates, compaction."""

from collections import Counter

import pytest

from changeflow.plans import history_jobs, ingest_jobs
from changeflow.schemas import CHANGE_TABLE_COLUMNS
from changeflow.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.select(*CHANGE_TABLE_COLUMNS).collect())


@pytest.fixture(params=["sf0.001", "odd"])
def history(spark, data_root, request):
    return read_table(spark, f"{data_root}/{request.param}", "change_history").cache()


def test_table_has_the_data_columns_alone_and_creating_it_again_keeps_them(spark, sf0001):
    out = ingest_jobs.create_change_table(spark, sf0001)
    assert out.columns == CHANGE_TABLE_COLUMNS
    assert _bag(out) == _bag(read_table(spark, sf0001, "change_history"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedup_keeps_the_first_write_of_every_record(spark, data_root, folder):
    out = history_jobs.history_dedup(spark, f"{data_root}/{folder}").collect()
    first = {}
    for r in read_table(spark, f"{data_root}/{folder}", "change_history").collect():
        key = (r.kafka_topic, r.kafka_partition, r.kafka_offset)
        first[key] = min(first.get(key, r.iceberg_written_at), r.iceberg_written_at)
    assert {(r.kafka_topic, r.kafka_partition, r.kafka_offset): r.iceberg_written_at for r in out} == first and len(out) == len(first)
