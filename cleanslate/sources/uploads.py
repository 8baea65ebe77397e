"""Uploaded files stored as rows (file id, name, bytes): format, encoding, dialect, cells.

Every file is one row, so all detection runs as column expressions over the file table and
scales with the number of files.  Parsing turns each file into long-format cells
`(file_id, row_no, col_no, column_name, value)`; after the first split into records, rows of
one file are spread over tasks like any other rows.

Format rules, first match wins: empty or blank -> error; zip holding xl/workbook.xml ->
xlsx; zip whose mimetype is the OpenDocument spreadsheet -> ods; PAR1 magic -> parquet; one
JSON value starting with [ or { -> json; every non-blank line a JSON object -> jsonl; a
control byte other than tab/CR/LF -> error; anything else -> delimited text.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cleanslate.config import EXTENSION_FORMATS, NULL_TOKENS

ODS_MIME = b"application/vnd.oasis.opendocument.spreadsheet"
DELIMITERS = ((",", "comma"), ("\t", "tab"), (";", "semicolon"), ("|", "pipe"))

# A quoted span, which may hold anything (quotes doubled).  Possessive quantifiers keep the
# matcher linear and off the stack, however long the field.
QUOTED = r'"(?:[^"]++|"")*+"'


def split_records(text: Column, sep: Column) -> Column:
    """Records of delimited text.  Quotes open a span only at the start of a field; line breaks
    outside such spans end the record."""
    out = None
    for s, _ in DELIMITERS:
        field = f"(?:{QUOTED}[^{s}\r\n]*+|[^{s}\r\n]*+)"
        found = F.regexp_extract_all(text, F.lit(f"(?=[^\r\n]){field}(?:[{s}]{field})*+"), F.lit(0))
        out = F.when(sep == s, found) if out is None else out.when(sep == s, found)
    return out


def _field_pattern(sep: str) -> str:
    """A separator followed by one field: quoted (up to the next separator or the end) or
    unquoted.  Records are prefixed with the separator so every field has one before it."""
    s = "\\t" if sep == "\t" else "\\" + sep if sep in "|" else sep
    return f'{s}({QUOTED}(?={s}|$)|[^{s}]*)'


def text_of(content: Column) -> Column:
    return content.cast("string")


# -- names --------------------------------------------------------------------------

def extension(name: Column) -> Column:
    """Lower-cased text from the last dot of the last path segment, '' without a dot."""
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(base, r"(\.[^.]*)$", 1))


def reader_label(ext: Column) -> Column:
    out = None
    for e, label in EXTENSION_FORMATS:
        out = F.when(ext == e, label) if out is None else out.when(ext == e, label)
    return out


# -- content ------------------------------------------------------------------------

def _one_json_value(text: Column) -> Column:
    """Whether the whole text is one JSON value, by the letter of the standard.

    The text is put into an object before a key that it can't hold.  Only if the text is one value
    and nothing more does the parser get to that key."""
    key = F.md5(text)
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"'), key, F.lit('":0}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.map_contains_key(F.from_json(wrapped, "map<string,string>", strict), key),
                      F.lit(False))


def _jsonl(text: Column) -> Column:
    lines = F.filter(F.split(text, r"\r?\n"), lambda l: F.trim(l) != "")
    ok = F.forall(lines, lambda l: F.ltrim(l).startswith("{") & _one_json_value(l))
    return (F.size(lines) > 0) & ok


@F.pandas_udf(StringType())
def _workbook_format(content: pd.Series) -> pd.Series:
    """xlsx or ods by what the directory of a zip archive lists; null for all else."""
    def find(body: bytes | None) -> str | None:
        if body is None:
            return None
        try:
            with zipfile.ZipFile(io.BytesIO(body)) as archive:
                names = archive.namelist()
                if "xl/workbook.xml" in names:
                    return "xlsx"
                return "ods" if "mimetype" in names and archive.read("mimetype") == ODS_MIME else None
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError):
            return None
    return content.map(find).astype(object)


def detect_format(content: Column) -> Column:
    text = text_of(content)
    head = F.substring(content, 1, 4)
    # Only archives go to the Python step that reads their directory.
    book = _workbook_format(F.when(head == F.unhex(F.lit("504B0304")), content))
    lead = F.substring(F.ltrim(F.regexp_replace(text, r"^[\s\x{FEFF}]+", "")), 1, 1)
    return (F.when(F.coalesce(F.length(content), F.lit(0)) == 0, "error")
            .when(text.rlike(r"\A\s*\z"), "error")
            .when(book.isNotNull(), book)
            .when(head == F.lit(b"PAR1"), "parquet")
            .when(lead.isin("[", "{") & _one_json_value(_strip_bom(text)), "json")
            .when(_jsonl(_strip_bom(text)), "jsonl")
            .when(text.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F]"), "error")
            .otherwise("delimited"))


def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def detect_encoding(content: Column) -> Column:
    return F.when(F.is_valid_utf8(text_of(content)), "UTF-8").otherwise("ISO-8859-1")


def decode(content: Column, encoding: Column) -> Column:
    """Text of a file: UTF-8 (byte-order mark dropped) or Latin-1."""
    return F.when(encoding == "ISO-8859-1", F.decode(content, "ISO-8859-1")).otherwise(
        _strip_bom(F.make_valid_utf8(text_of(content))))


def detect_delimiter(text: Column, ext: Column | None = None) -> Column:
    """The separator whose per-line count matches its first-line count on most lines of
    the 4,096-character sample (quoted spans removed); comma when nothing qualifies."""
    sample = F.substring(text, 1, 4096)
    cut = F.length(text) > 4096
    last_nl = F.length(sample) - F.locate("\n", F.reverse(sample)) + 1
    sample = F.when(cut & (F.locate("\n", F.reverse(sample)) > 0),
                    F.substring(sample, F.lit(1), last_nl - 1)).otherwise(sample)
    unquoted = F.regexp_replace(sample, r'"(?:[^"]++|"")*+"?', "")
    lines = F.split(unquoted, r"\r?\n")
    first = F.element_at(lines, 1)
    scores = []
    for i, (sep, _) in enumerate(DELIMITERS):
        pat = "\\t" if sep == "\t" else "\\" + sep if sep == "|" else sep
        first_n = F.regexp_count(first, F.lit(pat))
        agree = F.size(F.filter(lines, lambda l: F.regexp_count(l, F.lit(pat)) == first_n))
        score = F.when(first_n > 0, agree).otherwise(-1)
        # Higher score wins; among equal scores the earlier candidate wins.
        scores.append(F.struct(score.alias("s"), F.lit(-i).alias("o"), F.lit(sep).alias("d")))
    best = F.greatest(*scores)
    chosen = F.when(best["s"] > 0, best["d"]).otherwise(F.lit(","))
    if ext is not None:
        chosen = F.when(ext == ".tsv", F.lit("\t")).otherwise(chosen)
    return chosen


# -- delimited text -----------------------------------------------------------------

def split_fields(record: Column, sep: Column) -> Column:
    """Fields of one record under the file's separator, quotes removed and un-doubled."""
    out = None
    for s, _ in DELIMITERS:
        raw = F.regexp_extract_all(F.concat(F.lit(s), record), F.lit(_field_pattern(s)), 1)
        out = F.when(sep == s, raw) if out is None else out.when(sep == s, raw)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substr(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(out, unquote)


def unique_names(names: Column) -> Column:
    """Trim header names; a repeat of an earlier name gets the first of .1, .2, ... that makes
    a name no other header has.  Blank names stay blank and count as equal."""
    trimmed = F.transform(names, lambda n: F.regexp_replace(
        F.coalesce(n, F.lit("")), r"^\s+|\s+$", ""))

    def add(done, name):
        suffixed = F.transform(F.sequence(F.lit(1), 2 * F.size(trimmed)),
                               lambda k: F.concat(name, F.lit("."), k.cast("string")))
        free = F.array_except(F.array_except(suffixed, done), trimmed)
        return F.array_append(done, F.when(F.array_contains(done, name), F.get(free, F.lit(0)))
                              .otherwise(name))

    return F.aggregate(trimmed, F.array().cast("array<string>"), add)


def null_token(value: Column) -> Column:
    return F.when(~value.isin(list(NULL_TOKENS)), value)
