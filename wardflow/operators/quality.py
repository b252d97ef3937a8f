"""Profiling and data-quality checks.

Each check is one aggregation per input table (map-side combined), with the
per-table results stacked by name. Nothing is collected to the driver except a
table's schema, which is metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.exprs import format_date, join_sorted, norm_key
from wardflow.operators.model import dense_keys
from wardflow.operators.relational import top_n, total_order



def stack(dfs: list[DataFrame]) -> DataFrame:
    """Stacks labelled results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def stack_positional(dfs: list[DataFrame]) -> DataFrame:
    """Positional UNION ALL: the first input names the columns."""
    return reduce(DataFrame.union, dfs)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, type, rows, nulls and longest text (in code points)."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.max(F.char_length(F.col(f.name))).alias(f"l{i}"))
        one = df.agg(*aggs)
        entries = []
        for i, f in enumerate(fields):
            length = F.col(f"l{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
            entries.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("nulls"),
                    length.cast("int").alias("max_length"),
                )
            )
        parts.append(
            one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select(
                "table_name", "e.column_name", "e.position", "e.data_type", "rows", "e.nulls", "e.max_length"
            )
        )
    return stack(parts)


def _date_text_invalid(text: F.Column) -> F.Column:
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$") & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return ~F.coalesce(ok, F.lit(False))


def _int_date_invalid(v: F.Column) -> F.Column:
    s = v.cast("string")
    ok = s.rlike(r"^[0-9]{8}$") & F.try_to_date(s, "yyyyMMdd").isNotNull()
    return ~F.coalesce(ok, F.lit(False))


def date_column_audit(tables: dict[str, DataFrame], cells: DataFrame | None = None) -> DataFrame:
    """Counts values that are not valid calendar dates in every column named like ``date``.

    One aggregation per table covers all of its date-named columns.
    """
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if "date" in f.name.lower()]
        if not fields:
            continue
        aggs, entries = [], []
        for i, f in enumerate(fields):
            c = F.col(f.name)
            if isinstance(f.dataType, T.DateType):
                bad = F.lit(0).cast("bigint")
            elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
                bad = F.count_if(c.isNotNull() & _int_date_invalid(c))
            else:
                bad = F.count_if(c.isNotNull() & _date_text_invalid(c.cast("string")))
            aggs += [F.count(c).alias(f"nn{i}"), bad.alias(f"bad{i}")]
            entries.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"nn{i}").alias("non_null"), F.col(f"bad{i}").alias("unparseable"),
            ))
        parts.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
                "table_name", "e.column_name", "e.data_type", "e.non_null", "e.unparseable"
            )
        )
    if cells is not None:
        dc = cells.where(F.col("cell_type") == "date")
        parts.append(
            dc.agg(F.count("text").alias("non_null"), F.count_if(F.col("text").isNotNull() & _date_text_invalid(F.col("text"))).alias("unparseable"))
            .select(F.lit("sheet_cells").alias("table_name"), F.lit("text").alias("column_name"),
                    F.lit("string").alias("data_type"), "non_null", "unparseable")
        )
    return stack(parts)


def fact_summary(fact: DataFrame, wide: dict[str, DataFrame], wide_metrics: dict[str, int]) -> DataFrame:
    """Rows, dates, date range, trusts, regions and metrics of the long fact and each wide fact."""
    def summary(name: str, df: DataFrame, metrics: F.Column) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_records"), F.countDistinct("date").alias("distinct_dates"),
            F.min("date").alias("min_date"), F.max("date").alias("max_date"),
            F.countDistinct("trust_code").alias("distinct_trusts"),
            F.countDistinct("region_name").alias("distinct_regions"), metrics.alias("distinct_metrics"),
        ).select(F.lit(name).alias("table_name"), "*")

    parts = [summary("daily_pressure", fact, F.countDistinct(norm_key("metric_name")))]
    for name, df in wide.items():
        parts.append(summary(name, df, F.lit(wide_metrics[name]).cast("bigint")))
    return stack(parts)


def external_summary(weather: DataFrame, trends: DataFrame) -> DataFrame:
    """Rows, dates, range, cities and keywords of the weather and search tables."""
    def summary(name: str, df: DataFrame, cities: F.Column, keywords: F.Column) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("total_records"), F.countDistinct("date").alias("distinct_dates"),
            F.min("date").alias("min_date"), F.max("date").alias("max_date"),
            cities.alias("distinct_cities"), keywords.alias("distinct_keywords"),
        ).select(F.lit(name).alias("table_name"), "*")

    zero = F.lit(0).cast("bigint")
    return stack([
        summary("weather_daily", weather, F.countDistinct("city"), zero),
        summary("search_trends", trends, zero, F.countDistinct(norm_key("keyword"))),
    ])


def date_alignment(sources: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest date and distinct dates of each source."""
    return stack([
        df.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.countDistinct("date").alias("days"))
        .select(F.lit(name).alias("source"), "start_date", "end_date", "days")
        for name, df in sources.items()
    ])


def exact_quantiles(values: DataFrame, keys: list[str], value: str, qs: tuple[float, ...]) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between order statistics.

    The quantile ``q`` of ``n`` values is the value at 0-based position ``q*(n-1)``,
    interpolated between its neighbours. Nothing is gathered per group: values are
    counted per distinct value (map-side combined), range-partitioned by
    (group, value), and each distinct value gets its cumulative rank from a running
    sum inside its range partition plus the totals of the earlier partitions. Only
    the at most two order statistics each quantile needs are kept.
    """
    x = F.col(value)
    counts = values.where(x.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(*keys, value).withColumn("_pid", F.spark_partition_id())
    running = ranged.withColumn(
        "_run",
        F.sum("_c").over(Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
    )
    part_sums = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_ps"))
    offsets = part_sums.select(
        "_pid", *keys,
        F.coalesce(
            F.sum("_ps").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    totals = part_sums.groupBy(*keys).agg(F.sum("_ps").alias("_n"))
    pos = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs]
    needed = F.array_distinct(F.array(*[F.floor(p) for p in pos], *[F.least(F.floor(p) + 1, F.col("_n") - 1) for p in pos]))
    ranked = running.join(offsets, ["_pid", *keys]).join(totals, keys).withColumn(
        "_lo", F.col("_off") + F.col("_run") - F.col("_c")
    )
    hits = ranked.select(
        *keys, x.cast("double").alias("_x"),
        F.explode(F.filter(needed.cast("array<bigint>"),
                           lambda r: (r >= F.col("_lo")) & (r < F.col("_lo") + F.col("_c")))).alias("_r"),
    )
    picked = hits.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_x"))).alias("_m"))
    out = picked.join(totals, keys)
    cols = []
    for q, p in zip(qs, pos):
        lo, frac = F.floor(p), p - F.floor(p)
        hi = F.least(lo + 1, F.col("_n") - 1)
        a, b = F.element_at("_m", lo.cast("bigint")), F.element_at("_m", hi.cast("bigint"))
        cols.append((a + frac * (b - a)).alias(f"p{int(round(q * 100))}"))
    return out.select(*keys, *cols)


def describe_numeric(tables: dict[str, list[str]], frames: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.

    The numeric columns are stacked into (table, column, value) rows, so the moments
    are one map-side combined aggregation and the quartiles one distributed exact
    quantile computation over all columns together.
    """
    keys = ["table_name", "column_name"]
    long = stack([
        frames[name].select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])).alias("e"),
        ).select("table_name", F.col("e.k").alias("column_name"), F.col("e.v").alias("x"))
        for name, cols in tables.items()
    ])
    moments = long.groupBy(*keys).agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    quartiles = exact_quantiles(long, keys, "x", (0.25, 0.5, 0.75))
    return moments.join(quartiles, keys, "left").select(
        *keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def value_counts(columns: dict[str, DataFrame]) -> DataFrame:
    """Frequencies of non-NULL values per named column, largest first within each column."""
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column_name"), "value", "n")
        for c, df in columns.items()
    ]
    return stack(parts).orderBy("column_name", F.col("n").desc(), "value")


def _null_negative(name: str, df: DataFrame, measures: list[str]) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in measures])
    any_neg = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures])
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(F.when(any_null, 1).otherwise(0)).cast("bigint").alias("null_metrics"),
        F.sum(F.when(any_neg, 1).otherwise(0)).cast("bigint").alias("negative_metrics"),
    ).select(F.lit(name).alias("table_name"), "*")


def null_negative_audit(fact: DataFrame, wide: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows with missing or negative measures; an empty table gives NULL counts."""
    parts = [_null_negative("daily_pressure", fact, ["metric_value"])]
    parts += [_null_negative(name, df, cols) for name, (df, cols) in wide.items()]
    return stack(parts)


def key_uniqueness(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    return stack([
        df.agg(F.count(F.lit(1)).alias("total"), F.countDistinct(key).alias("unique_codes"))
        .select(F.lit(name).alias("table_name"), "total", "unique_codes")
        for name, (df, key) in dims.items()
    ])


def capacity_consistency(checks: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows where occupied exceeds open and the peak occupancy in percent, over rows with both measures.

    ``total_issues`` counts every row checked, as the established report names it.
    """
    parts = []
    for name, (df, open_c, occ_c) in checks.items():
        o, u = F.col(open_c), F.col(occ_c)
        rows = df.where(o.isNotNull() & u.isNotNull())
        pct = F.when(o > 0, u * 100.0 / o).otherwise(F.lit(0.0))
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("total_issues"),
                F.sum(F.when(u > o, 1).otherwise(0)).cast("bigint").alias("occupancy_exceeds_capacity"),
                F.max(pct).alias("max_occupancy_rate"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return stack(parts)


def one_to_one_violations(dim: DataFrame, code: str = "trust_code", name: str = "trust_name") -> DataFrame:
    names = (
        dim.where(F.col(name).isNotNull()).groupBy(code).agg(F.countDistinct(name).alias("n")).where("n > 1")
        .select(F.lit("Duplicate Names for Code").alias("issue_type"), F.col(code).alias("value"), "n")
    )
    codes = (
        dim.where(F.col(code).isNotNull()).groupBy(name).agg(F.countDistinct(code).alias("n")).where("n > 1")
        .select(F.lit("Duplicate Codes for Name").alias("issue_type"), F.col(name).alias("value"), "n")
    )
    return names.unionByName(codes)


def nulls_by_region(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("metric_value").isNull()).groupBy("region_name").agg(F.count(F.lit(1)).alias("null_count"))
        .select(F.lit("Nulls by Region").alias("analysis_type"), "region_name", "null_count")
        .orderBy(F.col("null_count").desc(), "region_name")
    )


def nulls_by_date(fact: DataFrame, over: int = 50) -> DataFrame:
    return (
        fact.where(F.col("metric_value").isNull()).groupBy("date").agg(F.count(F.lit(1)).alias("null_count"))
        .where(F.col("null_count") > over)
        .select(F.lit("Nulls by Date").alias("analysis_type"), format_date("date").alias("date_str"), "null_count")
        .orderBy(F.col("null_count").desc(), "date_str")
    )


def orphan_counts(checks: list[tuple[str, str, DataFrame, str, DataFrame]]) -> DataFrame:
    """Rows whose key has no dimension row (a NULL key counts), every relation of a table in one pass.

    Each table's keys meet the de-duplicated dimension keys through left joins (the
    dimensions are small and are broadcast when their measured size allows), and
    one aggregation counts the misses of every relation, so a fact is scanned once
    however many keys it carries.
    """
    by_table: dict[str, list[tuple[int, str, DataFrame, str, DataFrame]]] = {}
    for i, (table, relation, fact, key, dim) in enumerate(checks):
        by_table.setdefault(table, []).append((i, relation, fact, key, dim))
    parts = []
    for table, rels in by_table.items():
        fact = rels[0][2]
        rows = fact.select(*dict.fromkeys(key for _, _, _, key, _ in rels))
        for i, _, _, key, dim in rels:
            found = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_in{i}", F.lit(True))
            rows = rows.join(found, key, "left")
        counts = rows.agg(*[F.count_if(F.col(f"_in{i}").isNull()).alias(f"_miss{i}") for i, *_ in rels])
        entries = F.array(*[
            F.struct(F.lit(relation).alias("relation"), F.col(f"_miss{i}").alias("n"))
            for i, relation, *_ in rels
        ])
        parts.append(
            counts.select(F.explode(entries).alias("e")).select(
                F.lit("FK Check").alias("check_type"), F.lit(table).alias("table_name"),
                F.col("e.relation").alias("relation"), F.col("e.n").alias("mismatched_count"),
            )
        )
    return stack(parts)


def mapping_completeness(orgs: DataFrame, region_cities: DataFrame) -> DataFrame:
    regions = orgs.select(F.col("region_name")).distinct()
    df = regions.join(region_cities.select("region_name", "city"), "region_name", "left")
    status = F.when(F.col("city").isNull(), "NO MAPPING").otherwise("MAPPED")
    return df.select(F.col("region_name").alias("region"), F.col("city").alias("mapped_city"), status.alias("status")).orderBy(
        F.when(F.col("status") == "NO MAPPING", 0).otherwise(1), "region"
    )


def trusts_per_region(orgs: DataFrame) -> DataFrame:
    return orgs.groupBy("region_name").agg(F.countDistinct("trust_code").alias("trust_count")).orderBy(
        F.col("trust_count").desc(), "region_name"
    )


def weather_coverage(orgs: DataFrame, region_cities: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Trusts per region with its weather coverage: own cities, a borrowed proxy, or unknown."""
    counts = orgs.groupBy("region_name").agg(F.countDistinct("trust_code").alias("trust_count"))
    own = city_regions.groupBy("region_name").agg(join_sorted(F.collect_list("city"), "/").alias("own"))
    proxy = region_cities.select("region_name", F.col("city").alias("proxy"))
    df = counts.join(own, "region_name", "left").join(proxy, "region_name", "left")
    status = (
        F.when(F.col("own").isNotNull(), F.concat(F.lit("Covered - "), F.col("own")))
        .when(F.col("proxy").isNotNull(), F.concat(F.lit("Missing - Using "), F.col("proxy"), F.lit(" as proxy")))
        .otherwise("Unknown Coverage")
    )
    return df.select("region_name", "trust_count", status.alias("weather_coverage_status")).orderBy(
        F.col("trust_count").desc(), "region_name"
    )


def weather_records_by_region(weather: DataFrame, city_regions: DataFrame) -> DataFrame:
    return (
        weather.select("city").join(city_regions.select("city", "region_name"), "city")
        .groupBy("region_name", "city").agg(F.count(F.lit(1)).alias("weather_records"))
        .select("region_name", "city", "weather_records").orderBy("region_name", "city")
    )


def distinct_values(lists: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sorted distinct values of several columns, numbered from 1 with NULL first.

    Numbering uses distributed dense keys, so a list with many distinct values is
    never gathered into one window partition.
    """
    parts = []
    for label, (df, c) in lists.items():
        vals = df.select(F.col(c).alias("value")).distinct()
        parts.append(vals.select(F.lit(label).alias("list"), "value"))
    numbered = dense_keys(stack(parts), "value", "position", groups=("list",))
    return numbered.select("list", F.col("position").cast("int").alias("position"), "value")


def latest_rows_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Newest ``n`` rows of each table under a total order: date descending, then every column."""
    parts = []
    for name, df in tables.items():
        others = [f.name for f in df.schema.fields if f.name != "date"]
        order = total_order(df, ["date"], descending=("date",))
        text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in others])
        parts.append(
            top_n(df, ["date"], n, descending=("date",)).select(
                F.lit(name).alias("table_name"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "date", text.alias("row_text"),
            )
        )
    return stack(parts)


def source_summary(name: str, df: DataFrame, items_col: str | None) -> DataFrame:
    """Rows, columns, date range, sorted distinct items and an EMPTY/OK status of one source."""
    items = join_sorted(F.collect_set(items_col), ", ") if items_col else F.lit(None).cast("string")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        items.alias("items"),
    )
    return agg.select(
        F.lit(name).alias("source"), "rows", F.lit(len(df.columns)).alias("columns"), "start_date", "end_date",
        F.when(F.col("rows") > 0, F.col("items")).alias("items"),
        F.when(F.col("rows") == 0, "EMPTY").otherwise("OK").alias("status"),
    )


def extraction_summary(extracted: DataFrame) -> DataFrame:
    """Rows, date range, distinct days, trusts and metrics, and sorted metric and region lists."""
    return extracted.agg(
        F.count(F.lit(1)).alias("records"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.countDistinct("date").alias("days"), F.countDistinct("trust_name").alias("trusts"),
        F.countDistinct("metric").alias("metrics_count"),
        join_sorted(F.collect_set("metric"), "\n").alias("metrics"),
        join_sorted(F.collect_set("region"), "\n").alias("regions"),
    )


def trust_reporting_gaps(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per trust, the reported and missing days of the fact's calendar, the longest gap and the last report.

    A trust reports on a day if the fact holds a value under one of its keys. Gaps are counted in calendar
    positions, and those before the first and after the last report count too. Trusts that never report
    have one gap as long as the calendar. Reports are reduced to one row per trust and day before the
    window, which then holds at most the calendar of one trust.
    """
    positions = fact.select("date").distinct().withColumn("at", F.row_number().over(Window.orderBy("date")))
    size = fact.agg(F.countDistinct("date")).scalar()
    codes = orgs.select("org_key", "trust_code")
    reports = (fact.where("metric_value is not null").select("date", "org_key").distinct()
               .join(codes, "org_key").select("date", "trust_code").distinct().join(positions, "date"))
    before = F.coalesce(F.lag("at").over(Window.partitionBy("trust_code").orderBy("at")), F.lit(0))
    found = reports.withColumn("gap", F.col("at") - before - 1).groupBy("trust_code").agg(
        F.count("*").alias("days"), F.max("gap").alias("gap"), F.max("at").alias("last"), F.max("date").alias("last_report"))
    days = F.coalesce("days", F.lit(0)).cast("bigint")
    out = codes.select("trust_code").distinct().join(found, "trust_code", "left").withColumn("dates", size)
    return out.select(
        "trust_code", days.alias("days_reported"), (F.col("dates") - days).alias("days_missing"),
        F.try_divide(days, F.col("dates")).alias("reported_share"),
        F.greatest(F.coalesce("gap", F.lit(0)), F.col("dates") - F.coalesce("last", F.lit(0))).cast("bigint").alias("longest_gap"),
        "last_report")


def failed_checks(fact: DataFrame, orgs: DataFrame, services: DataFrame) -> DataFrame:
    """Every fact row with ``reasons``, the names of the integrity checks that it fails, or '' if it passes all.

    org_key and service_key must be known, the value must be present and not negative, and a trust's
    occupied beds may not exceed the most open beds it reported that day.
    """
    occupied = {"beds_occupied": "beds_open", "cc_adult_beds_occupied": "cc_adult_beds_open"}
    name = F.lower(F.trim("metric_name"))
    opened = (fact.where(name.isin(*occupied.values()) & F.col("metric_value").isNotNull())
              .groupBy(F.col("date").alias("open_date"), F.col("org_key").alias("open_org"), name.alias("open_metric"))
              .agg(F.max("metric_value").alias("most_open")))
    known_orgs = orgs.select(F.col("org_key").alias("known_org")).distinct()
    known_services = services.select(F.col("service_key").alias("known_service")).distinct()
    open_name = F.coalesce(*[F.when(name == used, free) for used, free in occupied.items()])
    joined = (fact.join(known_orgs, F.col("org_key") == F.col("known_org"), "left")
              .join(known_services, F.col("service_key") == F.col("known_service"), "left")
              .join(opened, (F.col("date") == F.col("open_date")) & (F.col("org_key") == F.col("open_org")) & (open_name == F.col("open_metric")), "left"))
    checks = {
        "org_key": F.col("known_org").isNull(),
        "service_key": F.col("known_service").isNull(),
        "missing_value": F.col("metric_value").isNull(),
        "negative_value": F.col("metric_value") < 0,
        "over_capacity": F.col("known_org").isNotNull() & (F.col("metric_value") > F.col("most_open")),
    }
    return joined.select(*fact.columns, F.concat_ws(",", *[F.when(failed, check) for check, failed in checks.items()]).alias("reasons"))
