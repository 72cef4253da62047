"""A plain-Python reading of the landing rules, used as the brute-force
reference for the Spark jobs: the standard ``csv`` module parses each file."""

from __future__ import annotations

import csv
import io
import math
import re

import duckdb

INBOUND = re.compile(r"^/landing/[^/]+/inbound$")


def deliveries(data_dir: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/landed_files.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def inventory(data_dir: str) -> list[dict]:
    latest: dict[str, dict] = {}
    for d in deliveries(data_dir):
        if not (INBOUND.match(d["dir_path"]) and d["file_name"].endswith(".csv")):
            continue
        path = d["dir_path"] + "/" + d["file_name"]
        cur = latest.get(path)
        if cur is None or (d["modified_at"], d["file_id"]) > (cur["modified_at"], cur["file_id"]):
            latest[path] = dict(d, path=path, length=len(d["content"].encode("utf-8")))
    return list(latest.values())


def parse(content: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(content)) if r]


def header_and_records(f: dict):
    rows = parse(f["content"])
    if not rows:
        return None, []
    return rows[0], rows[1:]


def scan_strings(files):
    out = []
    for f in files:
        header, records = header_and_records(f)
        for n, rec in enumerate(records, start=1):
            for i, name in enumerate(header):
                out.append((f["path"], n, i + 1, name, rec[i] if i < len(rec) else None))
    return out


def table_name(file_name: str) -> str:
    name = file_name.replace(".csv", "").replace(".json", "").replace(" ", "").replace("_", "")
    if name[:1].isdigit():
        name = "ii" + name
    return name.lower()


def unique_names(header: list[str]) -> list[str]:
    given: list[str] = []
    for name in header:
        new = name
        if name in given:
            new = name + "a"
            while new in header or new in given:
                new += "a"
        given.append(new)
    return given


def inferred(values: list[str | None], has_rows: bool) -> str:
    if not has_rows:
        return "string"
    cells = [v for v in values if v not in (None, "")]
    if not cells:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in cells):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in cells):
        return "double"
    return "string"


def numbered(header: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for name in header:
        k = seen.get(name, 0)
        out.append(name if k == 0 else f"{name}.{k}")
        seen[name] = k + 1
    return out


def master_rows(files, columns):
    safe = {}
    names_per_file = {}
    for f in files:
        header, _ = header_and_records(f)
        if header is None:
            continue
        names = [re.sub(r"[^A-Za-z0-9_]", "_", n) for n in numbered(header)]
        names_per_file[f["path"]] = names
        for n in names:
            safe.setdefault(n.lower(), set()).add(n)
    final = {}
    for group in safe.values():
        for rank, n in enumerate(sorted(group, key=lambda s: s.encode("utf-8")), start=1):
            final[n] = n if rank == 1 else f"{n}_{rank}"
    out = set()
    for f in files:
        header, records = header_and_records(f)
        if header is None:
            continue
        names = [final[n] for n in names_per_file[f["path"]]]
        for rec in records:
            cells = {}
            for i, n in enumerate(names):
                v = rec[i] if i < len(rec) else None
                cells[n] = None if v == "" else v
            out.add(tuple(cells.get(c) for c in columns) + (
                "to_be_assigned", f["file_name"], f["owner"], f["created_at"], f["modified_at"]))
    return out


def test_share_size(n: int) -> int:
    return math.ceil(0.3 * n - 1e-9)
