"""Folders of mixed files: merged by column name, whatever their formats."""

from __future__ import annotations

import os
from collections import defaultdict

from cleanslate.jobs import uploads
from cleanslate.jobs.folders import profile_folder, profile_upload_folder
from cleanslate.plans.report import Workspace
from cleanslate.sources.files import apart, load_path


def test_small_folder(spark, scratch):
    """Names differ in order, case and padding; one file has no rows; one row is all null."""
    folder = f"{scratch}/files"
    os.mkdir(folder)
    bodies = {"1.csv": "a, b \n1,x\nNA,\n", "2.CSV": "b;a\ny;2\n", "10.json": '[{"A": "NA", "b": null}]',
              "3.csv": "a,c\n", "4": "a\tb\n3\tz\n"}
    for name, body in bodies.items():
        with open(f"{folder}/{name}", "w") as out:
            out.write(body)
    found = {r.column_name: tuple(r)[1:] for r in profile_folder(spark, folder, Workspace(spark)).collect()}
    assert found == {"a": (3, 2, 40.0, 3, "numeric"), "b": (4, 2, 40.0, 3, "text"),
                     "A": (1, 4, 80.0, 1, "text")}
    table, _ = load_path(spark, folder)
    assert table.count() == 5 and set(table.columns) - {"_row_id"} == set(apart(["A", "a", "b"]))


def test_names_that_differ_in_case():
    assert apart(["a", "A", "a.1", "b"]) == ["a", "A.2", "a.1", "b"]


def test_uploads_as_a_folder(spark, data_dir):
    """The merged profile against the cells of all accepted uploads, counted in Python."""
    folder = f"{data_dir}/odd"
    found = {r.column_name: r for r in profile_upload_folder(spark, folder).collect()}
    accepted = {r.file_id: r for r in uploads.require_rows(spark, folder).where("status = 'accepted'").collect()}
    formats = {r.file_id: r.format for r in uploads.detect_format(spark, folder).collect()}
    files, values = defaultdict(set), defaultdict(list)
    for r in uploads.all_cells(spark, folder).collect():
        if r.file_id in accepted:
            name = r.column_name.strip()
            files[name].add(r.file_id)
            bare = formats[r.file_id] not in ("json", "jsonl") and r.value in uploads.U.NULL_TOKENS
            if r.value is not None and not bare:
                values[name].append(r.value)
    rows = sum(r.n_rows for r in accepted.values())
    assert set(files) <= set(found)
    for name, held in files.items():
        r = found[name]
        assert (r.n_files, r.missing, r.unique_count) == (
            len(held), rows - len(values[name]), len(set(values[name]))), name
