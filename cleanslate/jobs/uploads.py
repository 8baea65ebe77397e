"""Jobs over uploaded files: detect, decode, split, name, accept, ingest and profile.

The file table holds one row per upload with its bytes.  Detection is a set of column
expressions; parsing explodes each file into records and then cells; everything after that
is ordinary distributed work over cells.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.functions import NUMBER as U_NUMBER
from cleanslate.operators.file_clean import FileCleaner, LongTables
from cleanslate.plans.report import QualityReport, Workspace
from cleanslate.sinks.file_table import file_bodies
from cleanslate.sources import uploads as U
from cleanslate.sources import workbooks as W
from cleanslate.sources.parquet_uploads import parquet_parts
from cleanslate.sources.tables import table_version

MAP = "map<string,string>"


def uploads_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/raw_files.parquet"


def load(spark: SparkSession, tables_dir) -> DataFrame:
    """The upload table of a folder, or the files held by an `UploadRun`."""
    return run(spark, tables_dir).load()


def classify(files: DataFrame) -> DataFrame:
    """Adds extension, reader, format, encoding, delimiter and the decoded text."""
    ext = U.extension(F.col("file_name"))
    df = files.select("*", ext.alias("extension"), U.reader_label(ext).alias("reader"),
                      U.detect_format(F.col("content")).alias("format"))
    enc = F.when(F.col("format") == "delimited", U.detect_encoding(F.col("content")))
    df = df.withColumn("encoding", enc)
    text = (F.when(F.col("format") == "delimited", U.decode(F.col("content"), F.col("encoding")))
            .when(F.col("format").isin("json", "jsonl"),
                  U.decode(F.col("content"), F.lit("UTF-8"))))
    df = df.withColumn("text", text)
    return df.withColumn("delimiter", F.when(
        F.col("format") == "delimited", U.detect_delimiter(F.col("text"), F.col("extension"))))


_RUNS: dict = {}


class UploadRun:
    """One run over a set of uploads: the classified files and parsed cells, each written
    once.  The uploads come from a folder's file table or from any DataFrame of files (for
    instance one micro-batch of a stream)."""

    def __init__(self, spark, tables_dir: str | None = None, files: DataFrame | None = None,
                 folder: str | None = None):
        self.spark, self.tables_dir, self.files = spark, tables_dir, files
        self.ws = Workspace(spark, "uploads", folder)
        self._saved = {}

    def load(self) -> DataFrame:
        if self.files is not None:
            return self.files
        return self.spark.read.parquet(uploads_path(self.tables_dir))

    def saved(self, name, build):
        if name not in self._saved:
            self._saved[name] = self.ws.save(build(), name)
        return self._saved[name]


def run(spark, tables_dir) -> UploadRun:
    if isinstance(tables_dir, UploadRun):
        return tables_dir
    key = table_version(spark, uploads_path(tables_dir))
    if key not in _RUNS:
        _RUNS[key] = UploadRun(spark, tables_dir)
    return _RUNS[key]


def classified(spark, tables_dir) -> DataFrame:
    return run(spark, tables_dir).saved("files", lambda: classify(load(spark, tables_dir)))


# -- detection jobs -------------------------------------------------------------------

def read_auto(spark, tables_dir):
    f = load(spark, tables_dir)
    ext = U.extension(F.col("file_name"))
    return f.select("file_id", ext.alias("extension"), U.reader_label(ext).alias("format"))


def detect_format(spark, tables_dir):
    return load(spark, tables_dir).select(
        "file_id", U.detect_format(F.col("content")).alias("format"))


def detect_encoding(spark, tables_dir):
    return classified(spark, tables_dir).where(F.col("format") == "delimited").select(
        "file_id", "encoding")


def detect_delimiter(spark, tables_dir):
    return classified(spark, tables_dir).where(F.col("format") == "delimited").select(
        "file_id", "delimiter")


# -- delimited text -----------------------------------------------------------------

def _records(files: DataFrame, text_col, sep_col) -> DataFrame:
    """file_id, format, pos (0 = header), fields."""
    recs = files.select("file_id", "format", sep_col.alias("sep"), F.posexplode(
        U.split_records(text_col, sep_col)).alias("pos", "rec"))
    return recs.select("file_id", "format", "pos", U.split_fields(F.col("rec"), F.col("sep"))
                       .alias("fields"))


def _delimited_cells(recs: DataFrame) -> DataFrame:
    """Cells under their header names; filled cells beyond the header get a name by position."""
    header = recs.where(F.col("pos") == 0).select(
        "file_id", F.col("fields").alias("raw_names"),
        U.unique_names(F.col("fields")).alias("names"))
    data = recs.where(F.col("pos") > 0).join(header, "file_id")
    width = F.greatest(F.size("names"), F.size("fields"))
    cells = data.select("file_id", F.col("pos").cast("int").alias("row_no"), "names", "fields",
                        F.explode(F.sequence(F.lit(0), width - 1)).alias("i"))
    named = F.col("i") < F.size("names")
    name = F.when(named, F.get("names", "i")).otherwise(
        F.concat(F.lit("Unnamed: "), F.col("i").cast("string")))
    cells = cells.select(
        "file_id", "row_no", (F.col("i") + 1).cast("int").alias("col_no"),
        name.alias("column_name"), U.null_token(F.get("fields", "i")).alias("value"),
        named.alias("named"))
    return cells.where(F.col("named") | F.col("value").isNotNull()).drop("named")


def _delimited_headers(recs: DataFrame) -> DataFrame:
    h = recs.where(F.col("pos") == 0).select(
        "file_id", F.posexplode(F.arrays_zip(F.col("fields").alias("raw"),
                                             U.unique_names(F.col("fields")).alias("name")))
        .alias("i", "z"))
    return h.select("file_id", (F.col("i") + 1).cast("int").alias("col_no"),
                    F.col("z.raw").alias("raw_name"), F.col("z.name").alias("column_name"))


def csv_records(spark, tables_dir) -> DataFrame:
    f = classified(spark, tables_dir).where(F.col("format") == "delimited")
    return _records(f, F.col("text"), F.col("delimiter"))


def tsv_records(spark, tables_dir) -> DataFrame:
    """Records of uploads named .tsv, whatever text they hold; workbooks are no text."""
    f = classified(spark, tables_dir).where(
        (F.col("extension") == ".tsv") & ~F.col("format").isin("xlsx", "ods"))
    text = U.decode(F.col("content"), U.detect_encoding(F.col("content")))
    return _records(f, text, F.lit("\t"))


def read_csv(spark, tables_dir):
    return _delimited_cells(csv_records(spark, tables_dir))


def read_tsv(spark, tables_dir):
    """Cells of uploads named .tsv; a workbook under such a name is read as a workbook."""
    books = _workbook_cells(spark, tables_dir, F.col("extension") == ".tsv")
    return _delimited_cells(tsv_records(spark, tables_dir)).unionByName(W.cells(books))


# -- JSON -----------------------------------------------------------------------------

def _entries(text: Column) -> Column:
    """A JSON object's keys in document order, each with its value as text and its JSON type.

    The type tells an object or array from a string that only looks like one."""
    values = F.from_json(text, MAP)
    types = F.transform(F.map_values(F.from_json(text, "map<string,variant>")),
                        lambda v: F.schema_of_variant(v))
    return F.arrays_zip(F.map_keys(values).alias("key"), F.map_values(values).alias("value"),
                        types.alias("type"))


def _record_lists(body: Column) -> Column:
    """The entries of a JSON object that hold a non-empty array."""
    return F.filter(_entries(body), lambda e: F.coalesce(
        e["type"].startswith("ARRAY") & (F.json_array_length(e["value"]) > 0), F.lit(False)))


def _json_records(files: DataFrame) -> DataFrame:
    """file_id, row_no, rec (JSON text of each record)."""
    text = F.col("text")
    body = F.regexp_replace(text, r"^\s+|\s+$", "")
    first_list = _record_lists(body)
    unwrapped = F.when(F.size(first_list) > 0,
                       F.from_json(F.element_at(first_list, 1)["value"], "array<string>")
                       ).otherwise(F.array(body))
    lines = F.filter(F.split(text, r"\r?\n"), lambda l: F.trim(l) != "")
    recs = (F.when(F.col("format") == "jsonl", lines)
            .when(body.startswith("["), F.from_json(body, "array<string>"))
            .when(body.startswith("{"), unwrapped)
            .otherwise(F.array().cast("array<string>")))
    out = files.select("file_id", F.posexplode(recs).alias("pos", "rec"))
    return out.select("file_id", (F.col("pos") + 1).cast("int").alias("row_no"), "rec")


def _flatten(recs: DataFrame, save) -> DataFrame:
    """file_id, row_no, column_name, value, okey: leaf values with dotted names.  okey
    orders names the way flattened records list them: plain keys first, in document
    order, then the keys of nested objects.  One level per pass; the loop ends when no
    nested object is left (`save` materializes each level's nested rows)."""
    entry = F.posexplode(_entries(F.col("rec"))).alias("p", "e")
    cur = recs.select("file_id", "row_no", entry).select(
        "file_id", "row_no", F.col("e.key").alias("column_name"),
        F.col("e.value").alias("value"), F.col("e.type").alias("type"),
        F.array(F.col("p")).alias("path"))
    leaves = []
    for level in count():
        is_obj = F.coalesce(F.col("type").startswith("OBJECT"), F.lit(False))
        leaves.append(cur.where(~is_obj))
        nested = save(cur.where(is_obj), f"json-level-{level}")
        if nested.isEmpty():
            break
        cur = nested.select(
            "file_id", "row_no", "column_name", "path",
            F.posexplode(_entries(F.col("value"))).alias("p", "e")).select(
            "file_id", "row_no",
            F.concat(F.col("column_name"), F.lit("."), F.col("e.key")).alias("column_name"),
            F.col("e.value").alias("value"), F.col("e.type").alias("type"),
            F.concat("path", F.array("p")).alias("path"))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    depth = F.size("path")
    okey = F.transform("path", lambda p, i: F.struct(
        F.when(i < depth - 1, 1).otherwise(0).alias("nested"), p.alias("pos")))
    return out.select("file_id", "row_no", "column_name", "value", okey.alias("okey"))


def json_leaves(spark, tables_dir):
    r = run(spark, tables_dir)

    def build():
        recs = _json_records(json_files(spark, tables_dir))
        return _flatten(recs, save=r.ws.save)
    return r.saved("json-leaves", build)


def json_recs(spark, tables_dir):
    return run(spark, tables_dir).saved(
        "json-records", lambda: _json_records(json_files(spark, tables_dir)))


def json_files(spark, tables_dir) -> DataFrame:
    return classified(spark, tables_dir).where(F.col("format").isin("json", "jsonl"))


def read_json(spark, tables_dir):
    recs = json_recs(spark, tables_dir)
    leaves = json_leaves(spark, tables_dir)
    first = leaves.groupBy("file_id", "column_name").agg(
        F.min(F.struct("row_no", "okey")).alias("seen"))
    names = first.select("file_id", "column_name", F.dense_rank().over(
        _w_file().orderBy("seen", "column_name")).cast("int").alias("col_no"))
    grid = recs.select("file_id", "row_no").join(names, "file_id")
    vals = leaves.select("file_id", "row_no", "column_name", "value")
    return grid.join(vals, ["file_id", "row_no", "column_name"], "left").select(
        "file_id", "row_no", "col_no", "column_name", "value")


def _w_file():
    return Window.partitionBy("file_id")


def unwrap_json(spark, tables_dir):
    f = json_files(spark, tables_dir).where(F.col("format") == "json")
    body = F.regexp_replace(F.col("text"), r"^\s+|\s+$", "")
    f = f.where(body.startswith("{"))
    first_list = _record_lists(body)
    hit = F.element_at(first_list, 1)
    return f.select("file_id",
                    F.when(F.size(first_list) > 0, hit["key"]).alias("source_key"),
                    F.when(F.size(first_list) > 0, F.json_array_length(hit["value"]))
                    .otherwise(1).cast("bigint").alias("n_records"))


# -- workbooks ----------------------------------------------------------------------

def workbook_parts(spark, tables_dir) -> DataFrame:
    """Raw parts of every workbook; each is unzipped once per run."""
    books = classified(spark, tables_dir).where(F.col("format").isin("xlsx", "ods"))
    return run(spark, tables_dir).saved("workbook-parts", lambda: W.raw_cells(books))


def _workbook_cells(spark, tables_dir, which: Column | None = None) -> DataFrame:
    """Non-empty cells of the workbooks whose file meets a condition, or of all."""
    found = run(spark, tables_dir).saved(
        "workbook-cells", lambda: W.found_cells(workbook_parts(spark, tables_dir)))
    if which is None:
        return found
    return found.join(classified(spark, tables_dir).where(which).select("file_id"), "file_id",
                      "left_semi")


def read_xlsx(spark, tables_dir):
    return W.cells(_workbook_cells(spark, tables_dir, F.col("format") == "xlsx"))


def read_ods(spark, tables_dir):
    return W.cells(_workbook_cells(spark, tables_dir, F.col("format") == "ods"))


def read_workbooks(spark, tables_dir):
    return W.cells(_workbook_cells(spark, tables_dir))


# -- Parquet --------------------------------------------------------------------------

def parquet_upload_parts(spark, tables_dir) -> DataFrame:
    files = classified(spark, tables_dir).where(F.col("format") == "parquet")
    return run(spark, tables_dir).saved("parquet-parts", lambda: parquet_parts(files))


def read_parquet_uploads(spark, tables_dir):
    """Cells of every Parquet upload as text; nulls give no row."""
    cells = parquet_upload_parts(spark, tables_dir).where("part = 'cell'")
    names = cells.where("r = 1").select("file_id", "c", F.col("value").alias("column_name"))
    return cells.where("r > 1").join(names, ["file_id", "c"]).select(
        "file_id", (F.col("r") - 1).cast("int").alias("row_no"), F.col("c").cast("int").alias("col_no"),
        "column_name", "value")


# -- headers, cells, acceptance -------------------------------------------------------

def normalize_headers(spark, tables_dir):
    csv = _delimited_headers(csv_records(spark, tables_dir))
    tsv = _delimited_headers(tsv_records(spark, tables_dir)).join(csv, "file_id", "left_anti")
    books = W.headers(_workbook_cells(spark, tables_dir))
    return csv.unionByName(tsv).unionByName(books)


INTEGER = r"^\s*[+-]?\d+\s*$"


def column_types(cells: DataFrame) -> DataFrame:
    """file_id, col_no, column_name, n_null, col_type from text cells."""
    v = F.col("value")
    nn = v.isNotNull()
    g = cells.groupBy("file_id", "col_no").agg(
        F.first("column_name").alias("column_name"),
        F.count_if(~nn).cast("bigint").alias("n_null"),
        F.count_if(nn).alias("n"),
        F.coalesce(F.bool_and(F.when(nn, v.rlike(INTEGER))), F.lit(False)).alias("all_int"),
        F.coalesce(F.bool_and(F.when(nn, v.rlike(U_NUMBER))), F.lit(False)).alias("all_num"),
        F.coalesce(F.bool_and(F.when(nn, v.isin("True", "False"))), F.lit(False)).alias("all_bool"))
    t = (F.when(F.col("n") == 0, "string").when(F.col("all_int"), "bigint")
         .when(F.col("all_num"), "double").when(F.col("all_bool"), "boolean")
         .otherwise("string"))
    return g.select("file_id", "col_no", "column_name", "n_null", t.alias("col_type"))



def text_cells(spark, tables_dir) -> DataFrame:
    """The cells of read_csv and read_tsv, those of a file that both read once."""
    tsv = _delimited_cells(tsv_records(spark, tables_dir).where(F.col("format") != "delimited"))
    books = W.cells(_workbook_cells(spark, tables_dir, F.col("extension") == ".tsv"))
    return read_csv(spark, tables_dir).unionByName(tsv).unionByName(books)


def normalize_cells(spark, tables_dir):
    return column_types(text_cells(spark, tables_dir))


def all_cells(spark, tables_dir) -> DataFrame:
    """Cells of every parseable upload, each read by its format (written once per run)."""
    return run(spark, tables_dir).saved("cells", lambda: (
        read_csv(spark, tables_dir)
        .unionByName(read_json(spark, tables_dir))
        .unionByName(read_workbooks(spark, tables_dir))
        .unionByName(read_parquet_uploads(spark, tables_dir))))


def acceptance(spark, tables_dir) -> DataFrame:
    """file_id, format, status, reason, n_rows for every upload (written once per run)."""
    return run(spark, tables_dir).saved("acceptance", lambda: _acceptance(spark, tables_dir))


def _acceptance(spark, tables_dir) -> DataFrame:
    files = classified(spark, tables_dir).select("file_id", "format", "extension")
    csv_recs = csv_records(spark, tables_dir)
    csv_shape = csv_recs.groupBy("file_id").agg(
        (F.count(F.lit(1)) - 1).alias("rows"),
        F.max(F.when(F.col("pos") == 0, F.size("fields"))).alias("cols"))
    recs = json_recs(spark, tables_dir)
    leaves = json_leaves(spark, tables_dir)
    json_shape = recs.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).join(
        leaves.groupBy("file_id").agg(F.count_distinct("column_name").alias("cols")),
        "file_id", "left")
    books = _workbook_cells(spark, tables_dir)
    stored = parquet_upload_parts(spark, tables_dir)
    broken = (workbook_parts(spark, tables_dir).select("file_id", "part")
              .unionByName(stored.select("file_id", "part")).where("part = 'error'")
              .select("file_id").distinct().withColumn("broken", F.lit(True)))
    wb_shape = W.cells(books).groupBy("file_id").agg(F.max("row_no").alias("rows"))
    wb_cols = W.headers(books).groupBy("file_id").agg(F.count(F.lit(1)).alias("cols"))
    shapes = (csv_shape.unionByName(json_shape)
              .unionByName(wb_cols.join(wb_shape, "file_id", "left").select(
                  "file_id", "rows", "cols"))
              .unionByName(stored.where("part = 'rows'").select(
                  "file_id", F.col("r").alias("rows"), F.col("c").alias("cols"))))
    df = files.join(shapes, "file_id", "left").join(broken, "file_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    cols = F.coalesce(F.col("cols"), F.lit(0))
    unreadable = ((F.col("format") == "error") | F.col("broken").isNotNull())
    status = F.when(unreadable | (rows == 0) | (cols == 0), "rejected").otherwise("accepted")
    reason = (F.when(unreadable, "unreadable").when(rows == 0, "no_rows")
              .when(cols == 0, "no_columns"))
    return df.select("file_id", "format", status.alias("status"), reason.alias("reason"),
                     F.when(status == "accepted", rows).otherwise(0).cast("bigint")
                     .alias("n_rows"))


def require_rows(spark, tables_dir, quarantine: str | None = None):
    """Accept or reject every upload; rejected files are written aside with their reason."""
    acc = acceptance(spark, tables_dir)
    folder = quarantine or f"{run(spark, tables_dir).ws.folder}/quarantine"
    rejected = acc.where(F.col("status") == "rejected").join(
        load(spark, tables_dir), "file_id")
    rejected.write.mode("overwrite").parquet(folder)
    return acc.select("file_id", "status", "reason", "n_rows")


def ingest_uploads(spark, tables_dir):
    """Every accepted upload as typed cells: file_id, format, row_no, col_no, column_name,
    value (null tokens mapped), col_type and the value parsed to that type: `whole` holds
    integers exactly, `number` any number, `flag` booleans."""
    acc = acceptance(spark, tables_dir).where(F.col("status") == "accepted").select(
        "file_id", "format")
    cells = all_cells(spark, tables_dir).join(acc, "file_id")
    types = column_types(cells).select("file_id", "col_no", "col_type")
    out = cells.join(types, ["file_id", "col_no"])
    v = F.col("value")
    bare = F.regexp_replace(v, r"^\s+|\s+$", "")
    return out.select(
        "file_id", "format", "row_no", "col_no", "column_name", "value", "col_type",
        F.when(F.col("col_type") == "bigint", bare.try_cast("bigint")).alias("whole"),
        F.when(F.col("col_type").isin("bigint", "double"), bare.try_cast("double"))
        .alias("number"),
        F.when(F.col("col_type") == "boolean", F.lower(v) == "true").alias("flag"))


def upload_reports(spark, tables_dir):
    """Every accepted upload profiled and scored as its own table: one report row per
    file, with its format and parsed shape."""
    acc = acceptance(spark, tables_dir).where(F.col("status") == "accepted").select(
        "file_id", "format")
    cells = all_cells(spark, tables_dir).join(acc.select("file_id"), "file_id")
    report = QualityReport.from_cells(spark, cells, by="file_id")
    out = report.report().join(acc, "file_id")
    return out.select("file_id", "format", *[c for c in report.report().columns
                                             if c != "file_id"])



def upload_duplicates(spark, tables_dir):
    """Uploads with the name and bytes of an earlier one, each with the first of its kind.

    Files are told apart by length and SHA-256, so their bytes are never shuffled."""
    files = load(spark, tables_dir).select(
        "file_id", "file_name", "uploaded_at", F.sha2("content", 256).alias("digest"),
        F.length("content").alias("size"))
    same = Window.partitionBy("file_name", "digest", "size")
    order = same.orderBy("uploaded_at", "file_id")
    return files.select(
        "file_id", F.first("file_id").over(order).alias("first_file_id"),
        (F.row_number().over(order) - 1).cast("int").alias("copy_no"),
        F.count("*").over(same).alias("n_uploads")).where("copy_no > 0")


# -- cleaning ---------------------------------------------------------------------------

def long_tables(spark, tables_dir) -> LongTables:
    """Every accepted upload as a table of its own: delimited columns typed, all others text."""
    accepted = acceptance(spark, tables_dir).where("status = 'accepted'").select(
        "file_id", "format", "n_rows")
    value = F.when(F.col("format").isin("json", "jsonl"), F.col("value")).otherwise(
        U.null_token(F.col("value")))
    cells = all_cells(spark, tables_dir).join(accepted, "file_id").select(
        "file_id", "row_no", F.col("col_no").alias("ordinal"), "column_name", "format",
        value.alias("value"))
    types = column_types(read_csv(spark, tables_dir)).select(
        "file_id", F.col("col_no").alias("ordinal"), F.col("col_type").alias("dtype"))
    heads = W.headers(_workbook_cells(spark, tables_dir)).select(
        "file_id", F.col("col_no").alias("ordinal"), "column_name").join(accepted, "file_id", "left_semi")
    stored = parquet_upload_parts(spark, tables_dir).where("part = 'cell' AND r = 1").select(
        "file_id", F.col("c").cast("int").alias("ordinal"), F.col("value").alias("column_name"))
    heads = heads.unionByName(stored.join(accepted, "file_id", "left_semi"))
    columns = (cells.select("file_id", "ordinal", "column_name").unionByName(heads).distinct()
               .join(types, ["file_id", "ordinal"], "left").fillna("string", "dtype"))
    rows = accepted.select("file_id", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))
                           .alias("row_no"))
    return LongTables(rows, columns, cells.drop("column_name", "format"))


def output_format(ext: Column) -> Column:
    """The format in which a cleaned upload is given back, by its lower-cased extension."""
    return (F.when(ext.isin(".tsv", ".json", ".parquet"), F.substr(ext, F.lit(2)))
            .when(ext.isin(".xlsx", ".xls", ".xlsm"), "xlsx").otherwise("csv"))


def clean_uploads(spark, tables_dir, folder: str | None = None):
    """Strict-clean every accepted upload on its own profile and write it in its own format.

    The cleaned files are rows of a table in `folder`: file_id, part, file_name (<name>_cleaned
    with the format's extension), format and content."""
    cleaner = FileCleaner(spark, long_tables(spark, tables_dir))
    fmt = output_format(F.col("extension"))
    stem = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.[^.]*$", "")
    files = classified(spark, tables_dir).select("file_id", F.concat(
        stem, F.lit("_cleaned."), fmt).alias("file_name"), fmt.alias("format"))
    bodies = file_bodies(cleaner.cleaned(), files)
    bodies.write.mode("overwrite").parquet(folder or f"{run(spark, tables_dir).ws.folder}/cleaned")
    return cleaner.summary().join(files, "file_id").select(
        "file_id", "n_rows_in", "n_rows_out", "n_cols_in", "n_cols_out", "n_filled",
        F.col("format").alias("out_format"))
