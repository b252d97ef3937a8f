"""Capacity workbooks: copy detection, cell-table reshaping, rejects, and decoding.

A landed workbook arrives as a tall cell table ``(file, sheet, row_idx, col_idx,
cell_type, text)``, one row per non-blank cell. Each data sheet has a two-row
header: row 13 holds a date at the first column of each date block and row 14 one
metric header per column. Trust rows start below, with region, code and name in
columns 1, 3 and 4 and measures from column 5.

The reshaping is three joins over cell rows, with no per-row Python:

* the header map (one row per sheet column) is forward-filled by a window that
  partitions by (file, sheet), so a partition is one sheet's header width;
* trust attributes are a conditional aggregation per (file, sheet, row);
* measure cells join both on their position, which addresses values by column
  index rather than by header name.

Copies are found per file from an order-independent fingerprint of its cell set
(row count and the sums of two 64-bit cell hashes), confirmed exactly by an anti join against
the kept file, so two files are copies only when their cell sets are equal.
"""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.exprs import HEADER_TRIM, metric_label, parse_decimal
from wardflow.operators.relational import drop_missing_keys, drop_total_rows
from wardflow.sources.tables import dealt_by, ensure_checkpoint_dir, listed, replace_partitions, table_exists

log = logging.getLogger(__name__)

# Sheets that the extraction reads.
DATA_SHEETS = ("Total G&A beds", "Adult G&A beds", "Adult critical care", "Flu", "RSV")

# Layout of a data sheet, 0-based.
DATE_ROW = 13
HEADER_ROW = 14
FIRST_BODY_ROW = 15
FIRST_MEASURE_COL = 5
REGION_COL, CODE_COL, NAME_COL = 1, 3, 4

# Labels of national subtotal rows.
TOTAL_LABELS = ("ENGLAND",)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Type of the one cell that stands for a workbook or sheet that can't be read; its text is the reason.
UNREADABLE = "unreadable"

CELL_KEY = ["sheet", "row_idx", "col_idx", "cell_type", "text"]


def snapshot_date(file: F.Column) -> F.Column:
    """The yyyy-mm-dd folder in a landing path."""
    return F.to_date(F.regexp_extract(file, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def workbook_prints(cells: DataFrame) -> DataFrame:
    """One row per file: its number of cells and the sums of two hashes of them, equal for equal cell sets."""
    key = F.struct(*[F.col(c) for c in CELL_KEY])
    hashes = [F.xxhash64(key), F.xxhash64(F.lit("wardflow"), key)]
    # Each 64-bit hash is summed as two 32-bit halves in bigint: exact, with no
    # overflow below 2^31 cells per file, and cheaper than a decimal sum.
    halves = []
    for i, h in enumerate(hashes):
        halves.append(F.sum(F.col("_h").getItem(i).bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"lo{i}"))
        halves.append(F.sum(F.shiftright(F.col("_h").getItem(i), 32)).alias(f"hi{i}"))
    return cells.select("file", F.array(*hashes).alias("_h")).groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), *halves
    )


def workbook_duplicates(cells: DataFrame) -> DataFrame:
    """One row per file: the smallest file name among its exact copies, and the group size.

    Files are first grouped by fingerprint (cell count and two 64-bit hash sums,
    aggregated map-side). Each candidate copy is then checked cell by cell against
    the smallest file of its group only, so the exact check shuffles just the cells
    of workbooks that look alike, and a file is never paired with every other file.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    prints = workbook_prints(cells).checkpoint()
    grouped = prints.withColumn(
        "candidate", F.min("file").over(Window.partitionBy("n", "lo0", "hi0", "lo1", "hi1"))
    )
    alike = grouped.where(F.col("file") != F.col("candidate"))
    to_check = alike.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = listed(alike.select("file", "candidate"))
    mine = cells.join(pairs, "file").select("file", F.col("candidate").alias("kept"), *CELL_KEY)
    kept_candidates = listed(pairs.select(F.col("candidate").alias("file")).distinct())
    theirs = cells.join(kept_candidates, "file", "left_semi").select(F.col("file").alias("kept"), *CELL_KEY)
    cell = ["kept", *CELL_KEY]
    missing = dealt_by(mine, to_check, *cell).join(dealt_by(theirs, to_check, *cell).hint("merge"), cell, "left_anti").select("file").distinct()
    confirmed = pairs.join(missing, "file", "left_anti").select("file", F.col("candidate").alias("kept_file"))
    files = prints.select("file").join(confirmed, "file", "left").withColumn(
        "kept_file", F.coalesce("kept_file", "file")
    )
    sizes = files.groupBy("kept_file").agg(F.count(F.lit(1)).alias("copies"))
    return files.join(sizes, "kept_file").select(
        "file", "kept_file", (F.col("file") != F.col("kept_file")).alias("is_copy"), "copies"
    )


def distinct_workbook_cells(cells: DataFrame) -> DataFrame:
    """Cells of the files that copy no other file (one file per copy group).

    The kept-file list (one small row per workbook) is checkpointed to the shared
    checkpoint folder, so copy detection runs once even though the extraction reads
    the cells in three branches, and its lineage is cut before the large joins.
    """
    kept = listed(workbook_duplicates(cells).where(~F.col("is_copy")).select("file"))
    return cells.join(kept, "file", "left_semi")


def header_map(cells: DataFrame) -> DataFrame:
    """(file, sheet, col_idx, date, header) for each dated, headed measure column.

    A column takes the date of the nearest date cell of the date row at or to its
    left; its header is the header-row text trimmed of spaces, tabs and line breaks.
    """
    hdr = cells.where(F.col("row_idx").isin(DATE_ROW, HEADER_ROW) & (F.col("col_idx") >= FIRST_MEASURE_COL))
    is_date = (F.col("row_idx") == DATE_ROW) & (F.col("cell_type") == "date")
    parsed = F.try_to_date(F.substring("text", 1, 10), "yyyy-MM-dd")
    header = F.nullif(F.btrim(F.col("text"), F.lit(HEADER_TRIM)), F.lit(""))
    per_col = hdr.groupBy("file", "sheet", "col_idx").agg(
        F.max(F.when(is_date, F.struct(parsed.alias("d")))).alias("dcell"),
        F.max(F.when(F.col("row_idx") == HEADER_ROW, header)).alias("header"),
    )
    w = Window.partitionBy("file", "sheet").orderBy("col_idx").rowsBetween(Window.unboundedPreceding, 0)
    filled = per_col.withColumn("dcell", F.last("dcell", ignorenulls=True).over(w))
    return filled.select("file", "sheet", "col_idx", F.col("dcell.d").alias("date"), "header").where(
        F.col("date").isNotNull() & F.col("header").isNotNull()
    )


def body_rows(cells: DataFrame) -> DataFrame:
    """(file, sheet, row_idx, region, trust_code, trust_name) of every row below the headers."""
    body = cells.where((F.col("row_idx") >= FIRST_BODY_ROW) & F.col("col_idx").isin(REGION_COL, CODE_COL, NAME_COL))
    return body.groupBy("file", "sheet", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == REGION_COL, F.col("text"))).alias("region"),
        F.max(F.when(F.col("col_idx") == CODE_COL, F.col("text"))).alias("trust_code"),
        F.max(F.when(F.col("col_idx") == NAME_COL, F.col("text"))).alias("trust_name"),
    )


def trust_rows(cells: DataFrame, total_labels: tuple[str, ...] = TOTAL_LABELS) -> DataFrame:
    """Body rows with a code and a name.

    National subtotal rows (name equal to a total label, trimmed, any case) are dropped.
    """
    return drop_total_rows(drop_missing_keys(body_rows(cells), ["trust_code", "trust_name"]), "trust_name", total_labels)


def _with_rows(figures: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """Cells with their sheet ``rows``; both are dealt for ``count`` cells, in parts that fit into a task's memory."""
    place = ["file", "sheet", "row_idx"]
    return dealt_by(figures, count, *place).join(dealt_by(rows, count, *place).hint("merge"), place)


def measure_cells(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Measure cells of kept trust rows under kept columns, with their row and column attributes.

    ``cells`` must already exclude copied workbooks.
    """
    data = cells.where(F.col("sheet").isin(list(sheets)))
    hm = listed(header_map(data))
    m = data.where((F.col("row_idx") >= FIRST_BODY_ROW) & (F.col("col_idx") >= FIRST_MEASURE_COL))
    return (
        _with_rows(m, trust_rows(data), data.count())
        .join(hm, ["file", "sheet", "col_idx"])
        .withColumn("metric", metric_label("sheet", "header"))
        .withColumn("value", parse_decimal("text"))
    )


def extract_cells(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Long rows of the distinct workbooks' parsed measure cells, with the names of their file and sheet."""
    return _extracted(distinct_workbook_cells(cells), sheets)


def _extracted(cells: DataFrame, sheets: tuple[str, ...]) -> DataFrame:
    return measure_cells(cells, sheets).where(F.col("value").isNotNull()).select(
        snapshot_date(F.col("file")).alias("snapshot_date"), "date", "region", "trust_code", "trust_name", "metric",
        "value", "sheet", "file",
    )


def sitrep_workbook_extract(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Long rows of date, trust, metric and value, skipping copies, totals and junk values."""
    return extract_cells(cells, sheets).drop("sheet", "file")


def sitrep_rejected_values(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Quarantine: measure cells read by the extraction whose text is not a decimal number."""
    mc = measure_cells(distinct_workbook_cells(cells), sheets)
    return mc.where(F.col("value").isNull()).select(
        "file", "sheet", "row_idx", "col_idx", "trust_code", "metric", "date", "text"
    )


def national_total_reconciliation(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Each column's printed national total against the sum of the trust figures that the extraction keeps.

    A sheet's national row is the first one named by a total label. Trust rows and that row are summed
    in one aggregation per column, so figures lost with a trust that has no name or code show up as a
    difference. Columns without a national cell are left out.
    """
    data = distinct_workbook_cells(cells).where(F.col("sheet").isin(list(sheets)))
    is_total = F.coalesce(F.upper(F.btrim("trust_name", F.lit(HEADER_TRIM))).isin(*TOTAL_LABELS), F.lit(False))
    first = F.min(F.when(F.col("national"), F.col("row_idx"))).over(Window.partitionBy("file", "sheet"))
    rows = body_rows(data).withColumn("national", is_total).withColumn("first", first)
    trusts = ~F.col("national") & F.col("trust_code").isNotNull() & F.col("trust_name").isNotNull()
    rows = rows.where(trusts | (F.col("row_idx") == F.col("first"))).select("file", "sheet", "row_idx", "national")
    figures = data.where((F.col("row_idx") >= FIRST_BODY_ROW) & (F.col("col_idx") >= FIRST_MEASURE_COL))
    figures = _with_rows(figures, rows, data.count())
    figures = figures.join(listed(header_map(data)), ["file", "sheet", "col_idx"])
    figures = figures.withColumn("value", parse_decimal("text"))
    trust_value = F.when(~F.col("national"), F.col("value"))
    totals = figures.groupBy("file", "sheet", "col_idx", "date", metric_label("sheet", "header").alias("metric")).agg(
        F.count_if("national").alias("printed"), F.max(F.when(F.col("national"), F.col("value"))).alias("national_total"),
        F.coalesce(F.sum(trust_value), F.lit(0.0)).alias("trust_total"), F.count(trust_value).alias("trusts"),
    )
    return totals.where("printed > 0").drop("printed").withColumn("difference", F.col("national_total") - F.col("trust_total"))


def published_figure_revisions(extracted: DataFrame, rows: int | None = None) -> DataFrame:
    """Every figure that a later snapshot changed, with its old and new value.

    A figure is a date, trust code and metric; its value in a snapshot is the largest one there. It is
    compared with the latest earlier snapshot that also holds it. The window runs over one figure's
    snapshots, after each snapshot's repeats were combined. ``rows`` is about the number of extracted rows;
    with it, large extractions are spread over as many tasks as they need.
    """
    figure = ["date", "trust_code", "metric"]
    values = dealt_by(extracted.where("snapshot_date is not null"), rows, *figure).groupBy(*figure, "snapshot_date").agg(F.max("value").alias("value"))
    earlier = Window.partitionBy(*figure).orderBy("snapshot_date")
    compared = values.withColumns({"previous_snapshot": F.lag("snapshot_date").over(earlier), "previous_value": F.lag("value").over(earlier)})
    return compared.where("value <> previous_value").select(
        *figure, "snapshot_date", "previous_snapshot", "previous_value", "value",
        (F.col("value") - F.col("previous_value")).alias("change"))


def sheet_report(cells: DataFrame, sheets: tuple[str, ...] = DATA_SHEETS) -> DataFrame:
    """Per distinct workbook and data sheet: dated columns, trust rows, extracted and rejected cells.

    A sheet whose header cannot be read yields no columns; it is reported here and
    the other sheets go on.
    """
    data = distinct_workbook_cells(cells).where(F.col("sheet").isin(list(sheets)))
    present = data.select("file", "sheet").distinct()
    cols = header_map(data).groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("columns"))
    rows = trust_rows(data).groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("trust_rows"))
    mc = measure_cells(data, sheets).groupBy("file", "sheet").agg(
        F.count("value").alias("extracted"), F.count_if(F.col("value").isNull()).alias("rejected")
    )
    out = present.join(cols, ["file", "sheet"], "left").join(rows, ["file", "sheet"], "left").join(
        mc, ["file", "sheet"], "left"
    )
    out = out.fillna(0, ["columns", "trust_rows", "extracted", "rejected"])
    return out.withColumn("status", F.when(F.col("extracted") > 0, "OK").otherwise("SKIPPED"))


def write_extract(
    spark: SparkSession, cells: DataFrame, out_dir: str, sheets: tuple[str, ...] = DATA_SHEETS, resume: bool = True,
    snapshots_at_once: int = 100,
) -> DataFrame:
    """Writes extracted rows as Parquet partitioned by snapshot date, some snapshots at a time.

    Every row names its workbook (``file``) and that workbook's content (``print``), so the
    table itself tells which workbooks are finished; those without any valid row are listed in
    its ``_without_rows`` folder. With ``resume`` only new and corrected workbooks are extracted,
    and a stopped run goes on after its last finished snapshots; without it every workbook in
    ``cells`` is. A written snapshot keeps the stored rows of workbooks that ``cells`` does not
    hold, and loses those of a corrected workbook even if nothing valid takes their place.
    Returns the per-sheet report of this run.
    """
    ensure_checkpoint_dir(spark)
    without_rows = f"{out_dir}/_without_rows"
    prints = workbook_prints(cells).select("file", F.xxhash64("n", "lo0", "hi0", "lo1", "hi1").alias("print"))
    landed = (
        workbook_duplicates(cells).join(prints, "file")
        .select("file", "print", "is_copy", snapshot_date(F.col("file")).alias("snapshot_date")).checkpoint()
    )
    due = landed.where(~F.col("is_copy"))
    if resume and table_exists(spark, out_dir):
        stored = spark.read.parquet(out_dir).select("file", "print").distinct()
        due = due.join(stored.select("print"), "print", "left_anti")
        if table_exists(spark, without_rows):
            # A workbook that has rows in the table was corrected since, whatever it held before.
            empty = spark.read.parquet(without_rows).join(stored, "file", "left_anti")
            due = due.join(empty, ["file", "print"], "left_anti")
    due = due.checkpoint()
    dates = [r["snapshot_date"] for r in due.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for at in range(0, len(dates), snapshots_at_once):
        group = dates[at:at + snapshots_at_once]
        chosen = F.col("snapshot_date").isin([d for d in group if d]) | (F.col("snapshot_date").isNull() & F.lit(None in group))
        files = due.where(chosen).select("file", "print")
        new = _extracted(cells.join(files.select("file"), "file", "left_semi"), sheets).drop("sheet").join(files, "file").checkpoint()
        rows, before = new, []
        if table_exists(spark, out_dir):
            stored = spark.read.parquet(out_dir).where(chosen)
            before = [r["snapshot_date"] for r in stored.select("snapshot_date").distinct().collect()]
            current = landed.select("file", F.col("print").alias("landed"))
            kept = stored.join(files.select("print"), "print", "left_anti").join(current, "file", "left")
            rows = rows.unionByName(kept.where("landed is null or landed = print").drop("landed")).checkpoint()
        replace_partitions(rows, out_dir, "snapshot_date")
        if before:
            after = {r["snapshot_date"] for r in rows.select("snapshot_date").distinct().collect()}
            for day in [d for d in before if d not in after]:
                folder = f"{out_dir}/snapshot_date={day or '__HIVE_DEFAULT_PARTITION__'}"
                rows.drop("snapshot_date").limit(0).write.mode("overwrite").parquet(folder)
        files.join(new.select("file"), "file", "left_anti").write.mode("append").parquet(without_rows)
    report = sheet_report(cells, sheets)
    skipped = report.where(F.col("status") == "SKIPPED").count()
    if skipped:
        log.warning("%d sheets yielded no rows and were skipped; the report lists them", skipped)
    return report


# ---------------------------------------------------------------------------
# Decoding landed .xlsx files into the cell table.
# ---------------------------------------------------------------------------

def xlsx_decoder():
    """A decoder that returns all cells of one .xlsx file as a list; see ``xlsx_reader``."""
    read = xlsx_reader()
    return lambda path, content: [cell for part in read(path, content) for cell in part]


def xlsx_reader(cells_at_once: int = 20_000):
    """Builds the workbook reader as a closure, so it ships to Python workers by value.

    The reader takes the zipped XML of one .xlsx file apart with the standard library:
    shared and inline strings, numbers, booleans and date-styled serial numbers
    (written as yyyy-MM-dd). Blank cells give no row. It yields lists of up to ``cells_at_once``
    cells, so memory doesn't grow with the sheets. A sheet's cells wait in a temporary file
    until its end is reached, because one that breaks off gives none.
    """
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    # Built-in number formats that display dates.
    date_format_ids = set(range(14, 23)) | {45, 46, 47}

    def col_index(ref: str) -> int:
        n = 0
        for ch in ref:
            if not ch.isalpha():
                break
            n = n * 26 + (ord(ch.upper()) - 64)
        return n - 1

    def row_index(ref: str) -> int:
        return int("".join(ch for ch in ref if ch.isdigit())) - 1

    def is_date_format(code: str) -> bool:
        # Quoted text, colours and other bracketed parts, and escaped signs are shown as they are.
        text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.', "", code).lower()
        return "d" in text or "y" in text

    def read(path: str, content: bytes) -> Iterator[list[tuple]]:
        import datetime as dt
        import io
        import pickle
        import posixpath
        import tempfile
        import zipfile
        from xml.etree import ElementTree as ET

        m = "{%s}" % ns["m"]

        def elements(file, tag: str):
            for _, element in ET.iterparse(file):
                if element.tag == m + tag:
                    yield element
                    element.clear()

        def sheet_cells(name: str, file) -> Iterator[tuple]:
            for c in (c for row in elements(file, "row") for c in row.iter(m + "c")):
                ref, t, v = c.get("r"), c.get("t", "n"), c.find("m:v", ns)
                if t == "inlineStr":
                    node = c.find("m:is", ns)
                    text = None if node is None else "".join(x.text or "" for x in node.iter(m + "t"))
                    kind = "text"
                elif v is None or v.text is None:
                    continue
                elif t == "s":
                    text, kind = shared[int(v.text)], "text"
                elif t in ("str", "e"):
                    text, kind = v.text, "text"
                elif t == "b":
                    text, kind = ("TRUE" if v.text == "1" else "FALSE"), "text"
                elif int(c.get("s", "0")) in date_styles:
                    text = (day_zero + dt.timedelta(days=int(float(v.text)))).isoformat()
                    kind = "date"
                else:
                    num = float(v.text)
                    text, kind = (str(int(num)) if num.is_integer() else repr(num)), "number"
                if text:
                    yield path, name, row_index(ref), col_index(ref), kind, text

        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = set(z.namelist())
            shared: list[str] = []
            if "xl/sharedStrings.xml" in names:
                with z.open("xl/sharedStrings.xml") as file:
                    for si in elements(file, "si"):
                        shared.append("".join(t.text or "" for t in si.iter(m + "t")))
            date_styles: set[int] = set()
            if "xl/styles.xml" in names:
                root = ET.fromstring(z.read("xl/styles.xml"))
                custom = {int(nf.get("numFmtId")): nf.get("formatCode", "") for nf in root.findall("m:numFmts/m:numFmt", ns)}
                xfs = root.find("m:cellXfs", ns)
                for i, xf in enumerate([] if xfs is None else xfs.findall("m:xf", ns)):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in date_format_ids or (fid in custom and is_date_format(custom[fid])):
                        date_styles.add(i)
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            settings = wb.find("m:workbookPr", ns)
            from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
            day_zero = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30)
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            targets = {r.get("Id"): r.get("Target") for r in rels}
            for sh in wb.findall("m:sheets/m:sheet", ns):
                with tempfile.SpooledTemporaryFile(1 << 24) as waiting:
                    parts = 0
                    try:
                        target = targets[sh.get("{%s}id" % rel_ns)]
                        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                        with z.open(part) as file:
                            cells = sheet_cells(sh.get("name"), file)
                            while some := list(itertools.islice(cells, cells_at_once)):
                                pickle.dump(some, waiting)
                                parts += 1
                    except Exception as error:
                        yield [(path, sh.get("name"), None, None, UNREADABLE, f"{type(error).__name__}: {error}")]
                        continue
                    waiting.seek(0)
                    for _ in range(parts):
                        yield pickle.load(waiting)

    return read


def decode_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx", landing_root: str | None = None) -> DataFrame:
    """Decodes every workbook under ``folder`` in parallel, one file per task, into the cell table.

    ``file`` is the path relative to ``landing_root`` when given, else the full path.
    An .xlsx file cannot be split, so parallelism comes from the number of files;
    all reshaping happens afterwards in DataFrame operations. A file that can't be
    read gives one row with ``cell_type`` "unreadable" and the reason as its text, and so does a
    sheet that can't be read in a workbook whose other sheets can. These rows have no position, so
    the extraction passes over them.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content")
    )
    root = None if landing_root is None else "/" + landing_root.strip("/") + "/"
    read = xlsx_reader()
    cols = [f.name for f in CELL_SCHEMA.fields]

    def readable(name: str, content: bytes) -> Iterator[list[tuple]]:
        try:
            yield from read(name, content)
        except Exception as error:
            yield [(name, None, None, None, UNREADABLE, f"{type(error).__name__}: {error}")]

    def decode(batches):
        import pandas as pd

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path
                if root is not None:
                    plain = "/" + (path.split(":", 1)[1] if path.startswith("file:") else path).lstrip("/")
                    if plain.startswith(root):
                        name = plain[len(root):]
                for rows in readable(name, content):
                    yield pd.DataFrame(rows, columns=cols).astype({"row_idx": "Int32", "col_idx": "Int32"})

    return files.mapInPandas(decode, schema=CELL_SCHEMA)
