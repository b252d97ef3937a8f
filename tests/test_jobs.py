"""Writing jobs: the star-schema refresh and the idempotent, partition-scoped fact merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wardflow.plans import queries
from wardflow.sources import workbooks
from wardflow.sources.tables import Tables


def _partition_files(root: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("date=")}


def test_extract_writer_resumes_and_replaces_snapshots(spark, sf0001):
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="wardflow-extract-") + "/rows"
    cells = t.sheet_cells
    first_snapshot = cells.select(workbooks.snapshot_date(F.col("file")).alias("s")).agg(F.min("s")).first()[0]
    only_first = cells.where(workbooks.snapshot_date(F.col("file")) == F.lit(first_snapshot))
    workbooks.write_extract(spark, only_first, out)
    workbooks.write_extract(spark, cells, out)
    got = spark.read.parquet(out)
    expected = workbooks.sitrep_workbook_extract(cells)
    cols = expected.columns
    assert got.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select(*cols)).count() == 0


def test_every_trust_gets_its_own_key_however_many_there_are(spark):
    from wardflow.operators.model import dense_keys

    trusts = spark.range(100_000).selectExpr("concat('T', lpad(id, 7, '0')) as code", "repeat(cast(id as string), 6) as name")
    keyed = dense_keys(trusts, "code", "key")
    wrong = keyed.where("key <> cast(substring(code, 2) as bigint) + 1").count()
    assert (keyed.count(), keyed.select("key").distinct().count(), wrong) == (100_000, 100_000, 0)


def test_extract_writer_adds_late_workbooks_and_replaces_corrected_ones(spark, sf0001):
    cells = Tables(spark, sf0001).sheet_cells
    file = cells.where(workbooks.snapshot_date(F.col("file")).isNotNull()).agg(F.min("file")).first()[0]
    one = cells.where(F.col("file") == file)
    digit = F.col("text").rlike("^[0-9]+$") & (F.col("col_idx") >= workbooks.FIRST_MEASURE_COL)
    # A made-up second workbook of the same day, and a corrected first one.
    late = one.withColumns({"file": F.concat("file", F.lit(".late.xlsx")),
                            "text": F.when(digit, F.concat("text", F.lit("1"))).otherwise(F.col("text"))})
    corrected = one.withColumn("text", F.when(digit, F.concat("text", F.lit("2"))).otherwise(F.col("text")))
    out = tempfile.mkdtemp(prefix="wardflow-extract-") + "/rows"

    def stored():
        return sorted((r.file, r.value) for r in spark.read.parquet(out).collect())

    def due(*parts):
        return sorted((r.file, r.value) for p in parts for r in workbooks._extracted(p, workbooks.DATA_SHEETS).collect())

    workbooks.write_extract(spark, one, out)
    assert stored() == due(one) and stored()
    workbooks.write_extract(spark, late, out)
    assert stored() == due(one, late)
    workbooks.write_extract(spark, corrected, out)
    assert stored() == due(corrected, late)


def test_failed_read_is_not_taken_for_a_missing_table(spark):
    import pytest

    from wardflow.sources.tables import table_exists

    folder = tempfile.mkdtemp(prefix="wardflow-table-")
    assert not table_exists(spark, folder + "/none")
    with open(folder + "/part-0.parquet", "w") as broken:
        broken.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        table_exists(spark, folder)


def test_corrected_workbook_without_valid_rows_takes_its_old_rows_away(spark, sf0001):
    cells = Tables(spark, sf0001).sheet_cells
    file = cells.where(workbooks.snapshot_date(F.col("file")).isNotNull()).agg(F.min("file")).first()[0]
    one = cells.where(F.col("file") == file)
    # A made-up correction that leaves no number in the workbook.
    emptied = one.withColumn("text", F.when(F.col("row_idx") >= workbooks.FIRST_BODY_ROW, F.lit("n/a")).otherwise(F.col("text")))
    out = tempfile.mkdtemp(prefix="wardflow-extract-") + "/rows"
    workbooks.write_extract(spark, one, out)
    rows = spark.read.parquet(out).count()
    workbooks.write_extract(spark, emptied, out)
    assert rows and spark.read.parquet(out).count() == 0
    noted = spark.read.parquet(f"{out}/_without_rows")
    assert [r.file for r in noted.collect()] == [file]
    workbooks.write_extract(spark, emptied, out)
    assert noted.count() == spark.read.parquet(f"{out}/_without_rows").count() == 1
    workbooks.write_extract(spark, one, out)
    assert spark.read.parquet(out).count() == rows
