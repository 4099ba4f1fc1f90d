import math
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from farelane.operators import joins
from farelane.operators.ranks import (
    exact_quantiles,
    with_row_number,
    with_running_totals,
    value_counts,
)
from farelane.sources.small_tables import create_small_dataframe
from farelane.sources.workspace import materialize, new_work_folder, shared_folder
from farelane.streaming.jobs import start_query
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def groups():
    """Return random values grouped by key, heavily skewed toward the null key."""
    rng = random.Random(1)
    values_by_key = defaultdict(list)
    for _ in range(3_000):
        key = rng.choice([None, None, None, 1, rng.randrange(300)])
        values_by_key[key].append(rng.randrange(900))
    return values_by_key


def make_key_value_df(spark, values_by_key):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return create_small_dataframe(spark, rows, "key int, value bigint")


@pytest.mark.parametrize("few_values", [True, False])
def test_exact_quantiles_match_sorted_list(spark, many_tasks, groups, few_values):
    quantiles = {"a": 0.07, "b": 0.5, "c": 0.9, "d": 1.0}
    histogram_df = value_counts(
        make_key_value_df(spark, {**groups, -1: [None]}), ["key"], "value"
    )
    fractions = [Fraction(str(q)) for q in quantiles.values()]
    expected = [
        (key, *(sorted(values)[math.ceil(q * len(values)) - 1] for q in fractions))
        for key, values in groups.items()
    ]
    result_df = exact_quantiles(
        histogram_df, ["key"], "value", quantiles, few_values=few_values
    )
    assert_same_rows(result_df, [*expected, (-1, None, None, None, None)])


def test_running_totals_and_row_numbers_continue_across_partitions(
    spark, many_tasks, groups
):
    distinct_values = {key: sorted(set(values)) for key, values in groups.items()}
    df = make_key_value_df(spark, distinct_values)
    assert_same_rows(
        with_running_totals(df, ["key"], ["value"], ["value"]),
        [
            (key, value, running_total, sum(values))
            for key, values in distinct_values.items()
            for value, running_total in zip(values, accumulate(values), strict=True)
        ],
    )
    assert_same_rows(
        with_row_number(df, ["key"], [desc("value")]),
        [
            (key, value, rank, len(values))
            for key, values in distinct_values.items()
            for rank, value in enumerate(reversed(values), start=1)
        ],
    )


@pytest.mark.parametrize("max_bytes", [joins.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, groups, how, max_bytes
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 10)
    names = {key: f"name {key}" for key in (None, *range(2, 150))}
    lookup_df = create_small_dataframe(spark, names.items(), "key int, name string")
    expected = [
        (key, value) if how == "semi" else (key, value, names.get(key))
        for key, values in groups.items()
        for value in values
        if how == "left" or key in names
    ]
    joined_df = joins.join_lookup(
        make_key_value_df(spark, groups), lookup_df, ["key"], how, max_bytes
    )
    assert_same_rows(joined_df, expected)


def test_stream_joins_lookup_too_large_to_broadcast(spark, groups, tmp_path):
    input_df = make_key_value_df(spark, groups).repartition(5)
    input_df.write.parquet(str(tmp_path / "inbox"))
    lookup_df = create_small_dataframe(
        spark, [(None, "none"), (1, "one")], "key int, name string"
    )
    stream_df = spark.readStream.schema(input_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    writer = joins.join_lookup(
        stream_df, lookup_df, ["key"], max_broadcast_bytes=0
    ).writeStream
    writer = writer.option("path", str(tmp_path / "joined"))
    start_query(writer, str(tmp_path), every=None).awaitTermination()
    joined_df = spark.read.parquet(str(tmp_path / "joined"))
    assert_same_rows(joined_df, joins.join_lookup(input_df, lookup_df, ["key"]))


def test_materialize_keeps_size_estimate_accurate_across_self_joins(spark, capsys):
    df = spark.range(10)
    for _ in range(3):
        df = materialize(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert set(re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)) in (
        {"B"},
        {"KiB"},
    )
    assert df.count() == 10


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(("master", "allowed"), [("local[2]", True), ("yarn", False)])
def test_checkpoint_dir_is_optional_only_in_local_mode(master, allowed):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    if allowed:
        assert [shared_folder(session)] == checkpoint_dirs
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session)
