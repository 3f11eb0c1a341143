"""Properties of the results that hold on any input (checked on the odd tables)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from thermocline.plans import deployments, telemetry


def test_processed_keeps_one_row_per_clean_reading(spark, odd_tables_dir):
    processed = deployments.process_deployments(spark, odd_tables_dir)
    readings = deployments.ingest_logger_readings(spark, odd_tables_dir)
    assert processed.count() == readings.count()
    assert processed.select("deployment_id", "row_no").distinct().count() == processed.count()


def test_latch_never_reverts(spark, odd_tables_dir):
    states = deployments.deployment_state(spark, odd_tables_dir)
    w = Window.partitionBy("deployment_id").orderBy("row_no")
    seen_water = F.max(F.when(F.col("deployment_state") == "in_water", 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverted = states.withColumn("_seen", seen_water).filter(
        (F.col("_seen") == 1) & (F.col("deployment_state") == "pre_water")
    )
    assert reverted.count() == 0


def test_merged_visits_are_more_than_the_gap_apart(spark, odd_tables_dir):
    visits = telemetry.site_visits(spark, odd_tables_dir).collect()
    by_site: dict = {}
    for v in visits:
        by_site.setdefault((v.platform_id, v.site_code), []).append((v.t_start, v.t_end))
    assert by_site
    for spans in by_site.values():
        spans.sort()
        for (s0, e0), (s1, e1) in zip(spans, spans[1:]):
            assert s0 < e0 and s1 < e1
            assert s1 - e0 > timedelta(minutes=30)


def test_results_do_not_depend_on_partitioning(spark, odd_tables_dir):
    def rows():
        df = deployments.process_deployments(spark, odd_tables_dir)
        return sorted(tuple(r) for r in df.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
