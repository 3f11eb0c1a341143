"""Jobs whose cost must not grow faster than their tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from thermocline.operators.quantiles import _near_ranks, exact_quantiles
from thermocline.plans.fleet import PROCESSED_SCHEMA, Fleet
from thermocline.session import write_once

START = datetime(2024, 5, 1)


def processed_rows(spark, n):
    rows = [
        (d, k, START + timedelta(minutes=k), 50.0 + k / 1000, -130.0, 9.0, 9.5, "in_water", 1)
        for d in (1, 2)
        for k in range(0, 2 * n, 2)
    ]
    return spark.createDataFrame(rows, PROCESSED_SCHEMA)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def counted(df):
    """``df`` with a count of the rows that were computed for its readers."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(look, df.schema), seen


def test_a_track_is_numbered_once_for_its_visits(spark, small_tables_dir):
    fleet = Fleet(spark, small_tables_dir)
    n = fleet.fixes.count()
    fleet.ordered_fixes, seen = counted(write_once(fleet.ordered_fixes, "test-track"))
    assert fleet.visits.count() > 0
    assert seen.value == n


def test_only_values_near_a_wanted_rank_are_brought_together(spark):
    values = spark.range(20_000).selectExpr("id % 2 as key", "cast((id * 7919) % 20000 as double) / 100 as v")
    args = (["key"], "v", [0.0, 0.25, 0.5, 1.0])
    want = exact_quantiles(values, *args, count="n").orderBy("key").collect()
    assert exact_quantiles(values, *args, 0.5, count="n", stored=True).orderBy("key").collect() == want
    near = _near_ranks(values.withColumnRenamed("v", "_v"), ["key"], F.floor(F.col("_v") * 2).cast("long"), [0.5])
    assert 0 < near.count() <= 200
