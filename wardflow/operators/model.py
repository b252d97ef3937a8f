"""Star-schema construction: dimensions, surrogate keys and the wide and long facts.

Surrogate keys are 1-based positions in code-point order. They are assigned
without gathering the dimension into one partition: the distinct keys are range
partitioned by a sort, each partition's size is counted, and a row's key is its
partition's offset plus its rank inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import date_key, norm_key, season
from wardflow.sources.tables import dealt_by, ensure_checkpoint_dir, listed

# Wide-fact measures and the canonical long-fact metric that feeds each.
GA_MEASURES = {
    "beds_open": "beds_open",
    "beds_unavailable_non_covid": "beds_unavailable_non_covid",
    "beds_occupied": "beds_occupied",
}
CC_MEASURES = {"cc_adult_beds_open": "cc_adult_beds_open", "cc_adult_beds_occupied": "cc_adult_beds_occupied"}
FLU_MEASURES = {"flu_beds_occupied": "flu_beds_occupied", "flu_cc_beds_occupied": "flu_cc_beds_occupied"}

# Canonical metric names of workbook labels ("<sheet>_<header>").
CANONICAL_METRICS = {
    "Total G&A beds_Open": "beds_open",
    "Total G&A beds_Occupied": "beds_occupied",
    "Total G&A beds_Unavailable (non-COVID)": "beds_unavailable_non_covid",
    "Adult G&A beds_Open": "adult_ga_beds_open",
    "Adult G&A beds_Occupied": "adult_ga_beds_occupied",
    "Adult critical care_Open": "cc_adult_beds_open",
    "Adult critical care_Occupied": "cc_adult_beds_occupied",
    "Flu_G&A beds occupied": "flu_beds_occupied",
    "Flu_CC beds occupied": "flu_cc_beds_occupied",
    "RSV_Beds occupied": "rsv_beds_occupied",
}

# Service key by canonical metric prefix, for rows merged into the long fact.
SERVICE_PREFIXES = (("beds_", 1), ("adult_ga_", 1), ("cc_adult_", 2), ("flu_", 3), ("rsv_", 4))


def dense_keys(df: DataFrame, order_col: str, key_col: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``key_col`` = 1-based position of ``order_col`` in ascending order (NULL first) within ``groups``.

    ``df`` must hold each (group, value) once. A range-partitioned sort spreads the
    values over partitions; each partition's per-group size (one small row per
    partition and group) gives the offsets, and a row's key is its offset plus its
    rank inside its partition, so no group is ever numbered inside one task. The
    partitioned rows are checkpointed with their partition's number: computed twice,
    sizes and ranks could come from different partitions.
    """
    keys = list(groups)
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(*keys, F.col(order_col).asc_nulls_first()).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(F.col(order_col).asc_nulls_first()))
    )
    out = ranked.join(offsets, ["_pid", *keys]).withColumn(key_col, (F.col("_off") + F.col("_rank")).cast("bigint"))
    return out.drop("_pid", "_rank", "_off")


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per observed fact date: key, year, month, ISO week, weekday (Monday 0), season, weekend."""
    d = fact.select("date").distinct()
    return d.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.weekday("date").alias("weekday"),
        season("date").alias("season"),
        F.weekday("date").isin(5, 6).alias("is_weekend"),
    )


def _names(extracted: DataFrame) -> DataFrame:
    """The distinct names and regions of each trust in each snapshot.

    They are stored first, because Spark sorts the rows that it takes the smallest text of, and would sort
    every extracted figure instead of these few.
    """
    ensure_checkpoint_dir(extracted.sparkSession)
    return extracted.select("trust_code", "snapshot_date", "trust_name", "region").distinct().checkpoint()


def dim_organisation(extracted: DataFrame) -> DataFrame:
    """One row per trust code with 1-based keys in code order.

    Name and region come from the code's latest snapshot; disagreements resolve to
    the smallest name, then the smallest region, NULL regions last.
    """
    pick = F.min(
        F.struct(
            (-F.unix_date("snapshot_date")).alias("s"),
            F.col("trust_name").alias("n"),
            F.col("region").isNull().alias("rn"),
            F.col("region").alias("r"),
        )
    )
    codes = _names(extracted).groupBy("trust_code").agg(pick.alias("p")).select(
        "trust_code", F.col("p.n").alias("trust_name"), F.col("p.r").alias("region_name")
    )
    return dense_keys(codes, "trust_code", "org_key").select("org_key", "trust_code", "trust_name", "region_name")


def dim_service(extracted: DataFrame) -> DataFrame:
    """One row per sheet that yields extracted rows, with 1-based keys in name order."""
    sheets = extracted.select(F.col("sheet").alias("service_category")).distinct()
    return dense_keys(sheets, "service_category", "service_key").select("service_key", "service_category")


WIDE_FACTS = {"fact_ga_beds": GA_MEASURES, "fact_cc_adult": CC_MEASURES, "fact_flu_beds": FLU_MEASURES}


def wide_fact_base(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """One row per (date, org_key) with every wide-fact measure and a presence flag per wide fact.

    The three wide facts are filters of this one aggregation, so a job that needs
    several of them aggregates the long fact once and Spark reuses the exchange.
    Maxima are truncated to bigint; metric names compare trimmed and ignoring case.
    """
    m = norm_key("metric_name")
    measures = {out: src for group in WIDE_FACTS.values() for out, src in group.items()}
    rows = fact.where(F.col("org_key").isNotNull() & m.isin(list(measures.values())))
    aggs = [F.max(F.when(m == src, F.col("metric_value"))).alias(out) for out, src in measures.items()]
    aggs += [
        F.max(F.when(m.isin(list(group.values())), F.lit(1))).alias(f"_has_{name}") for name, group in WIDE_FACTS.items()
    ]
    wide = rows.groupBy("date", "org_key").agg(*aggs)
    wide = wide.select(
        "date", "org_key", *[F.col(c).try_cast("bigint").alias(c) for c in measures],
        *[f"_has_{name}" for name in WIDE_FACTS],
    )
    return wide.join(orgs.select("org_key", "trust_code", "region_name"), "org_key")


def _wide_fact(base: DataFrame, name: str) -> DataFrame:
    """Trust-days carrying any of the wide fact's metrics, with its measures.

    The G&A fact also has ``occupancy_rate``; NULL when capacity is not positive or occupancy is missing.
    """
    wide = base.where(F.col(f"_has_{name}") == 1).select("date", "org_key", "trust_code", "region_name", *WIDE_FACTS[name].keys())
    if name != "fact_ga_beds":
        return wide
    rate = F.when((F.col("beds_open") > 0) & F.col("beds_occupied").isNotNull(), F.col("beds_occupied") / F.col("beds_open"))
    return wide.withColumn("occupancy_rate", rate)


def wide_facts(fact: DataFrame, orgs: DataFrame) -> dict[str, DataFrame]:
    """All wide facts by name, from one stored aggregation, so the long fact is read once for them."""
    ensure_checkpoint_dir(fact.sparkSession)
    base = wide_fact_base(fact, orgs).checkpoint()
    return {name: _wide_fact(base, name) for name in WIDE_FACTS}


def fact_ga_beds(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    return _wide_fact(wide_fact_base(fact, orgs), "fact_ga_beds")


def fact_cc_adult(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    return _wide_fact(wide_fact_base(fact, orgs), "fact_cc_adult")


def fact_flu_beds(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    return _wide_fact(wide_fact_base(fact, orgs), "fact_flu_beds")


def canonical_metric(label: F.Column) -> F.Column:
    """Canonical metric name of a workbook label; unknown labels are lower-cased and joined by '_'."""
    expr = F.lower(F.regexp_replace(label, r"[^A-Za-z0-9]+", "_"))
    for src, dst in reversed(list(CANONICAL_METRICS.items())):
        expr = F.when(label == src, F.lit(dst)).otherwise(expr)
    return expr


def service_key_of(metric: F.Column) -> F.Column:
    expr = F.lit(None).cast("bigint")
    for prefix, key in reversed(SERVICE_PREFIXES):
        expr = F.when(metric.startswith(prefix), F.lit(key).cast("bigint")).otherwise(expr)
    return expr


def long_fact_from_extract(extracted: DataFrame, dim_org: DataFrame, dim_svc: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The long fact with surrogate keys, one row per extracted row (repeats kept), after the columns to ``keep``."""
    df = extracted.join(listed(dim_org.select("org_key", "trust_code", "region_name")), "trust_code", "left")
    df = df.join(dim_svc.select("service_key", F.col("service_category").alias("sheet")), "sheet", "left")
    return df.select(
        *keep, "date", date_key("date").alias("date_key"), "org_key", "service_key", "trust_code", "region_name",
        canonical_metric(F.col("metric")).alias("metric_name"), F.col("value").alias("metric_value"),
    )


def merge_pressure_fact(fact: DataFrame, extracted: DataFrame, orgs: DataFrame, rows: int | None = None) -> DataFrame:
    """Upserts an extracted workbook snapshot into the long fact.

    The merge key is (date, trust_code, metric) with metric names compared trimmed
    and case-insensitively. Per key, the newest snapshot's largest value replaces
    every existing row; untouched keys keep their rows, repeats included. ``rows`` is about the number of rows of
    both tables; with it, large ones are spread over as many tasks as they need.
    """
    key = ["date", "trust_code", "mkey"]
    key_org = orgs.groupBy("trust_code").agg(
        F.max(F.struct("org_key", "region_name")).alias("o")
    ).select("trust_code", F.col("o.org_key").alias("org_key"), F.col("o.region_name").alias("region_name"))
    new = extracted.select(
        "snapshot_date", "date", "trust_code", canonical_metric(F.col("metric")).alias("metric_name"), "value"
    ).withColumn("mkey", norm_key("metric_name"))
    best = dealt_by(new, rows, *key).groupBy(*key).agg(
        F.max(F.struct("snapshot_date", "value", "metric_name")).alias("b")
    )
    new_rows = best.join(listed(key_org), "trust_code", "left").select(
        "date", date_key("date").alias("date_key"), "org_key",
        service_key_of(F.col("b.metric_name")).alias("service_key"), "trust_code", "region_name",
        F.col("b.metric_name").alias("metric_name"), F.col("b.value").alias("metric_value"),
    )
    keys = best.select(*key)
    kept = dealt_by(fact.withColumn("mkey", norm_key("metric_name")), rows, *key).join(keys, key, "left_anti")
    cols = ["date", "date_key", "org_key", "service_key", "trust_code", "region_name", "metric_name", "metric_value"]
    return kept.select(*cols).unionByName(new_rows.select(*cols))


def merge_organisations(orgs: DataFrame, fact: DataFrame, extracted: DataFrame) -> DataFrame:
    """The organisation dimension with the trusts of extracted workbooks merged in.

    Existing keys never change. A trust's newest snapshot gives its name and region (an unknown region
    changes nothing), and if a code has several keys only the largest takes them. New trusts get the keys after
    the largest one in use anywhere, in order of their codes, so no stored fact falls to a new trust.
    """
    newest = F.max_by(F.struct("trust_name", "region"), F.coalesce("snapshot_date", F.lit("0001-01-01").cast("date")))
    landed = (_names(extracted).groupBy("trust_code", "snapshot_date").agg(F.min("trust_name").alias("trust_name"), F.min("region").alias("region"))
              .groupBy("trust_code").agg(newest.alias("landed")))
    current = orgs.groupBy("trust_code").agg(F.max("org_key").alias("org_key"))
    renamed = current.join(landed, "trust_code").select("org_key", "landed")
    kept = orgs.join(renamed, "org_key", "left").select(
        "org_key", "trust_code",
        F.when(F.col("landed").isNull(), F.col("trust_name")).otherwise(F.col("landed.trust_name")).alias("trust_name"),
        F.coalesce("landed.region", "region_name").alias("region_name"))
    used = orgs.select("org_key").union(fact.select("org_key")).agg(F.coalesce(F.max("org_key"), F.lit(0))).scalar()
    new = dense_keys(landed.join(orgs, "trust_code", "left_anti"), "trust_code", "position")
    return kept.unionByName(new.select(
        (F.col("position") + used).alias("org_key"), "trust_code", F.col("landed.trust_name").alias("trust_name"),
        F.col("landed.region").alias("region_name")))
