"""Invariants of the jobs over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.operators import views
from wardflow.plans import queries
from wardflow.sources.tables import Tables


def test_enrichment_keeps_trust_days(spark, sf001):
    s = queries.CapacityStack(spark, sf001)
    assert s.capacity().count() == s.trust_days.count()


def test_master_join_keeps_every_fact_row(spark, sf001):
    t = Tables(spark, sf001)
    linked = queries.master_linked_facts(spark, sf001)
    # weather repeats may multiply rows, never drop them
    assert linked.count() >= t.daily_pressure.count()
    assert linked.select("metric_name", "metric_value").distinct().count() == (
        t.daily_pressure.select("metric_name", "metric_value").distinct().count()
    )


def test_regional_sums_add_up_to_system_sums(spark, sf001):
    s = queries.CapacityStack(spark, sf001)
    reg = s.seasonal().groupBy("date").agg(F.sum("Region_Beds_Occupied").alias("r"))
    sysd = views.system_daily_overview(s.trust_days, s.sources).select("date", F.col("System_Occupied_Beds").alias("s"))
    bad = reg.join(sysd, "date").where(~F.col("r").eqNullSafe(F.col("s")))
    assert bad.count() == 0


def test_pivot_then_unpivot_is_identity_on_maxima(spark, sf001):
    td = queries.trust_day_metrics_pivot(spark, sf001)
    long = td.unpivot(["date", "org_key"], list(views.PIVOT_MEASURES), "m", "v").where(F.col("v").isNotNull())
    back = long.groupBy("date", "org_key").pivot("m", list(views.PIVOT_MEASURES)).agg(F.max("v"))
    cols = ["date", "org_key", *views.PIVOT_MEASURES]
    nonempty = td.dropna(how="all", subset=list(views.PIVOT_MEASURES)).select(*cols)
    assert nonempty.exceptAll(back.select(*cols)).count() == 0
    assert back.select(*cols).exceptAll(nonempty).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = queries.weekly_region_pressure_ranking(spark, sf001)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = queries.weekly_region_pressure_ranking(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    key = lambda r: (r.year, r.week_num, r.region_name or "")
    a = sorted(before.collect(), key=key)
    b = sorted(after, key=key)
    assert [(r.Pressure_Rank, r.High_Pressure_Days_Rank, round(r.Avg_Weekly_Occupancy, 9)) for r in a] == [
        (r.Pressure_Rank, r.High_Pressure_Days_Rank, round(r.Avg_Weekly_Occupancy, 9)) for r in b
    ]


def test_surrogate_keys_are_dense_and_ordered(spark, sf001):
    dim = queries.dim_organisation_build(spark, sf001).orderBy("org_key").collect()
    assert [r.org_key for r in dim] == list(range(1, len(dim) + 1))
    assert [r.trust_code for r in dim] == sorted(r.trust_code for r in dim)


def test_workbook_extract_does_not_depend_on_input_partitioning(spark, sf001):
    from wardflow.sources import workbooks

    cells = Tables(spark, sf001).sheet_cells
    base = workbooks.sitrep_workbook_extract(cells)
    spread = workbooks.sitrep_workbook_extract(cells.repartition(13, "row_idx"))
    assert base.exceptAll(spread).count() == 0 and spread.exceptAll(base).count() == 0


def test_hot_trust_is_combined_before_the_shuffle(spark):
    import contextlib
    import datetime as dt
    import io

    # made-up fact: one trust resubmits the same metric many times a day
    rows = [(dt.date(2024, 1, 1), 1, "beds_open", float(v)) for v in range(3000)]
    rows += [(dt.date(2024, 1, 1), 2, "beds_open", 5.0)]
    fact = spark.createDataFrame(rows, "date date, org_key bigint, metric_name string, metric_value double").repartition(6)
    orgs = spark.createDataFrame([(1, "T1", "A", "R"), (2, "T2", "B", "R")],
                                 "org_key bigint, trust_code string, trust_name string, region_name string")
    td = views.trust_day_metrics(fact, orgs)
    assert {r.org_key: r.ga_beds_open for r in td.collect()} == {1: 2999.0, 2: 5.0}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        td.explain()
    plan = out.getvalue()
    assert "partial_max" in plan
    assert plan.index("Exchange") < plan.rindex("partial_max")
