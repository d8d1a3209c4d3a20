"""Table and log sinks write each batch exactly once and expose only committed writes."""

import random
import shutil
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from lanemeter import files
from lanemeter.sinks.logs import append_log
from lanemeter.sinks.tables import Table
from lanemeter.sinks.topics import to_kafka_records
from lanemeter.sinks.upserts import UpsertTable
from tests.support import make_df, collect_sorted_rows, read_output_lines

SCHEMA = "key BIGINT, value BIGINT"


def test_append_is_idempotent_per_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.append(make_df(spark, SCHEMA, [(1, 1)]), part=0)
    assert collect_sorted_rows(
        table.append(make_df(spark, SCHEMA, [(1, 2)]), part=0)
    ) == [(1, 1)]
    table.append(make_df(spark, SCHEMA, [(2, 2)]))
    assert collect_sorted_rows(table.latest()) == [(2, 2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, 1, 0),
        (2, 2, 1),
    ]


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = spark.range(8, numPartitions=4).toDF("key")
    failing_col = when(col("key") == 7, raise_error("lost")).otherwise(0)
    with pytest.raises(SparkRuntimeException):
        table.append(df.withColumn("value", failing_col), part=0)
    assert table.read().count() == 0
    assert table.append(df.withColumn("value", lit(0)), part=0).count() == 8


@pytest.mark.parametrize("fan_in", [2, 64])
def test_upsert_replaces_or_deletes_all_rows_for_each_key(spark, tmp_path, fan_in):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=fan_in)
    batches = [
        ([(1, 1), (1, 1), (2, 2), (3, 3), (3, 4)], []),
        ([(3, 5)], [(2, None)]),
        ([(2, 6)], [(2, None), (9, None)]),
        ([], []),
        ([(4, 7)], [(3, None)]),
    ]
    for upserts, deletes in batches:
        table.upsert(
            make_df(spark, SCHEMA, upserts), remove=make_df(spark, SCHEMA, deletes)
        )
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 1), (2, 6), (4, 7)]
    assert collect_sorted_rows(table.read(before=2)) == [(1, 1), (1, 1), (3, 5)]
    assert collect_sorted_rows(table.read(matching=spark.range(2, 4).toDF("key"))) == [
        (2, 6)
    ]


def test_merge_aggregates_each_batch_once_across_compactions(spark, tmp_path):
    merge_exprs = [F.sum("value").alias("value")]
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], merge_exprs, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(make_df(spark, SCHEMA, [(None, 1), (batch_id % 2, 10)]), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 30), (1, 20), (None, 5)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "part=3",
        "part=4",
    }


def test_compaction_preserves_deletes_and_limits_partitions_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=2)
    expected = {}
    rng = random.Random(2)
    for batch_id in range(11):
        *upserted_keys, deleted_key = rng.sample(range(7), 3)
        batch_df = make_df(spark, SCHEMA, [(key, batch_id) for key in upserted_keys])
        table.upsert(
            batch_df, batch_id, remove=make_df(spark, SCHEMA, [(deleted_key, None)])
        )
        expected |= dict.fromkeys(upserted_keys, batch_id)
        expected.pop(deleted_key, None)
        assert dict(collect_sorted_rows(table.read())) == expected
    partitions_read = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert partitions_read == {"merged-3/part=7", "merged-1/part=9", "changes/part=10"}

    with mock.patch.object(files, "matches", wraps=files.matches) as matches_spy:
        table.read()
    listings = [files.matches(*call.args) for call in matches_spy.call_args_list]
    assert len(listings) == 3 and len(max(listings, key=len)) < 2 * 4


def test_compacted_partitions_do_not_depend_on_source_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "whole"), SCHEMA, ["key"], fan_in=2)
    for row in [(1, 1), (2, 2)]:
        table.upsert(make_df(spark, SCHEMA, [row]))
    shutil.copytree(tmp_path / "whole" / "merged-1", tmp_path / "kept" / "merged-1")
    compacted_table = UpsertTable(
        spark, str(tmp_path / "kept"), SCHEMA, ["key"], fan_in=2
    )
    compacted_table.upsert(make_df(spark, SCHEMA, [(2, 3)]))
    assert collect_sorted_rows(compacted_table.read()) == [(1, 1), (2, 3)]


def test_append_log_is_idempotent_per_batch(spark, tmp_path):
    for batch_id, text in [(0, "größer"), (0, "größer"), (1, "next")]:
        append_log(
            make_df(spark, "line_text STRING", [(text,)]), str(tmp_path), batch_id
        )
    assert read_output_lines(tmp_path) == ["größer", "next"]


def test_to_kafka_records_matches_kafka_sink_schema(spark):
    mails = make_df(
        spark, "topic STRING, mail_key STRING, payload STRING", [("t", "k", "{}")]
    )
    assert to_kafka_records(mails).first().asDict() == {
        "topic": "t",
        "key": "k",
        "value": "{}",
    }
