"""Loading delimited export files of all kinds. The files are made up for the test."""

from __future__ import annotations

import gzip
import os

from taskpulse.schema import EXPORT_COLUMNS
from taskpulse.sources import delimited
from taskpulse.sources.versions import commit

CELL = {c: "" for c in EXPORT_COLUMNS}


def land(folder: str, number: int, content: bytes, name: str = "export.csv") -> None:
    os.makedirs(f"{folder}/file_id={number}")
    with open(f"{folder}/file_id={number}/{name}", "wb") as out:
        out.write(content)


def table(rows: list[dict], columns=EXPORT_COLUMNS, sep: str = ";", end: str = "\n") -> bytes:
    quote = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in f'"\r\n{sep}') else v
    lines = [sep.join(quote(str(c)) for c in columns)] + [sep.join(quote(r.get(str(c).strip(), "x")) for c in columns) for r in rows]
    return (end.join(lines) + end).encode()


def test_cells_come_back_as_written(spark, scratch):
    odd = ['say "hi"; then\nnext\r\nline', " padded\t", "C:\\new\\", "été 😀", "0012", "1e5", '"', "a,b;c", "\\", "NULL"]
    first = [CELL | dict(zip(EXPORT_COLUMNS, odd)), CELL, CELL | {"Task_ID": "t"}, CELL | {"Task_ID": "t"}]
    land(scratch, 3, table(first))
    land(scratch, 1, table(first[:1] + first[2:], [" Owner ", "more", *reversed(EXPORT_COLUMNS[:-1]), "extra"], end="\r\n"))
    land(scratch, 7, gzip.compress(table([CELL | {"DAG_ID": str(i)} for i in range(2000)])), "export.csv.gz")
    land(scratch, 8, "\ufeff".encode() + table([]))
    found = delimited.load_exports(spark, scratch, f"{scratch}-out", ";").orderBy("file_id", "line_no").collect()
    # The first file ends its lines with CR LF, which inside a cell becomes LF.
    want = [(1, i + 1, *(r[c].replace("\r\n", "\n") for c in EXPORT_COLUMNS)) for i, r in enumerate(first[:1] + first[2:])]
    want += [(3, i + 1, *(r[c] for c in EXPORT_COLUMNS)) for i, r in enumerate(first)]
    want += [(7, i + 1, str(i), *[""] * 9) for i in range(2000)]
    assert [tuple(r) for r in found] == want and delimited.rejected_files(spark, f"{scratch}-out").isEmpty()


def test_one_bad_file_does_not_stop_the_others(spark, scratch):
    good = table([CELL | {"DAG_ID": "d"}])
    land(scratch, 1, good)
    land(scratch, 2, table([CELL], [c.lower() if c in ("DAG_ID", "Owner") else c for c in EXPORT_COLUMNS]))
    land(scratch, 3, b"\xd0\xcf\x11\xe0 not text \xff\xfe")
    land(scratch, 4, gzip.compress(os.urandom(10))[:5], "export.csv.gz")
    whole = gzip.compress(table([CELL | {"DAG_ID": os.urandom(40).hex()} for _ in range(60_000)]))
    land(scratch, 5, whole[:-200_000], "export.csv.gz")  # breaks off far behind its header
    land(scratch, 6, b"")
    os.makedirs(f"{scratch}/file_id=9")
    found = delimited.load_exports(spark, scratch, f"{scratch}-out", ";").collect()
    assert [tuple(r)[:3] for r in found] == [(1, 1, "d")]
    told = {r["file_id"]: (r["missing_columns"], r["message"]) for r in delimited.rejected_files(spark, f"{scratch}-out").collect()}
    every = ", ".join(EXPORT_COLUMNS)
    assert told == {2: ("DAG_ID, Owner", "Colonnes manquantes : DAG_ID, Owner"), 6: (every, f"Colonnes manquantes : {every}")} | {
        k: ("", "Fichier illisible") for k in (3, 4, 5, 9)}


def test_empty_folder_gives_no_lines(spark, scratch):
    assert delimited.load_exports(spark, scratch, f"{scratch}-out").isEmpty()


def test_lines_stay_where_they_are_read(spark, scratch):
    land(scratch, 1, table([CELL, CELL]))
    land(scratch, 2, table([CELL]))
    rows = delimited.read_cells(spark, scratch, delimited.check_headers(spark, scratch, ";"), ";")
    rows.write.parquet(f"{scratch}-out/v=1/lines-0")
    spark.createDataFrame([(0,)], "attempt int").write.parquet(f"{scratch}-out/v=1/complete")
    commit(spark, f"{scratch}-out/v=1")
    for df in (rows, delimited.loaded_lines(spark, f"{scratch}-out")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
