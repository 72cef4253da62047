"""Landing-area jobs against the plain-Python reading of the same rules."""

import json

import pytest

from tillroll.plans import landing as jobs

from . import landing_reference as ref
from .conftest import sf_dir

SCALES = ["sf0.001", "odd", "sf0.01"]


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_inventory(spark, scale):
    d = sf_dir(scale)
    cols = ["path", "org_code", "dir_path", "file_name", "file_id", "length", "owner",
            "created_at", "modified_at"]
    expected = sorted((tuple(f[c] for c in cols) for f in ref.inventory(d)), key=str)
    assert rows(jobs.csv_file_inventory(spark, d), cols) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_scan_strings(spark, scale):
    d = sf_dir(scale)
    assert rows(jobs.csv_scan_strings(spark, d)) == sorted(ref.scan_strings(ref.inventory(d)), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_header_rules(spark, scale):
    d = sf_dir(scale)
    files = ref.inventory(d)
    heads = {}
    for f in files:
        header, _ = ref.header_and_records(f)
        if header is not None:
            heads[f["path"]] = header
    schema = [(p, i + 1, n, "string") for p, h in heads.items() for i, n in enumerate(h)]
    assert rows(jobs.csv_header_schema(spark, d)) == sorted(schema, key=str)
    lower = [(p, i + 1, n, n.lower()) for p, h in heads.items() for i, n in enumerate(h)]
    assert rows(jobs.lowercase_columns(spark, d)) == sorted(lower, key=str)
    unique = [(p, i + 1, n, u) for p, h in heads.items()
              for i, (n, u) in enumerate(zip(h, ref.unique_names(h)))]
    assert rows(jobs.dedupe_headers(spark, d)) == sorted(unique, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_inferred_types(spark, scale):
    d = sf_dir(scale)
    expected = []
    for f in ref.inventory(d):
        header, records = ref.header_and_records(f)
        if header is None:
            continue
        for i, n in enumerate(header):
            vals = [r[i] if i < len(r) else None for r in records]
            expected.append((f["path"], i + 1, n, ref.inferred(vals, bool(records))))
    assert rows(jobs.csv_scan_inferred(spark, d)) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_names_and_classes(spark, scale):
    d = sf_dir(scale)
    files = ref.inventory(d)
    names = [(f["path"], f["file_name"], ref.table_name(f["file_name"])) for f in files]
    assert rows(jobs.table_name_from_file(spark, d)) == sorted(names, key=str)
    classes = [(f["path"], f["file_name"],
                "warehouse_data" if "iidw_" in f["file_name"] else "adhoc_data") for f in files]
    assert rows(jobs.route_files(spark, d)) == sorted(classes, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_provenance(spark, scale):
    d = sf_dir(scale)
    expected = []
    for f in ref.inventory(d):
        _, records = ref.header_and_records(f)
        for n in range(1, len(records) + 1):
            expected.append((f["path"], n, "to_be_assigned", f["file_name"], f["owner"],
                             f["created_at"], f["modified_at"]))
    assert rows(jobs.file_provenance(spark, d)) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_json_records(spark, scale):
    d = sf_dir(scale)
    expected = {}
    for f in ref.inventory(d):
        header, records = ref.header_and_records(f)
        for n, rec in enumerate(records, start=1):
            obj = {}
            for i, name in enumerate(header):
                obj[name.lower()] = rec[i] if i < len(rec) else None
            expected[(f["path"], n)] = obj
    got = {(r["path"], r["record_no"]): json.loads(r["record"])
           for r in jobs.csv_to_jsonl(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_union_by_name(spark, scale):
    d = sf_dir(scale)
    cols = ["Id", "Customer_ID", "Retailer_ID", "Total_Price", "Created_At", "Amount", "Reason"]
    expected = []
    for f in ref.inventory(d):
        header, records = ref.header_and_records(f)
        if header is None or ",".join(header) not in (jobs.RECEIPT_EXPORT_HEADER, jobs.RETURNS_HEADER):
            continue
        for rec in records:
            cell = {n: (rec[i] if i < len(rec) and rec[i] != "" else None)
                    for i, n in enumerate(header)}
            expected.append(tuple(cell.get(c) for c in cols))
    assert rows(jobs.union_by_name(spark, d)) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_master_table(spark, scale):
    d = sf_dir(scale)
    df = jobs.master_table(spark, d)
    assert df.columns == jobs.MASTER_COLUMNS + jobs.PROVENANCE_COLUMNS
    expected = ref.master_rows(ref.inventory(d), jobs.MASTER_COLUMNS)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_export(spark, scale, scratch_dir):
    d = sf_dir(scale)
    master = jobs.master_table(spark, d)
    expected = []
    for r in master.collect():
        obj = {}
        for c in master.columns:
            v = r[c]
            if v is not None:
                obj[c] = str(v) if not hasattr(v, "isoformat") else \
                    spark.sql(f"select cast(timestamp_ntz'{v.isoformat(sep=' ')}' as string)").first()[0]
        expected.append(json.dumps(obj, sort_keys=True))
    got = [json.dumps(json.loads(r["record"]), sort_keys=True)
           for r in jobs.sparse_json_export(spark, d, out_dir=scratch_dir).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_export_round_trip(spark, scale, scratch_dir):
    d = sf_dir(scale)
    master = jobs.master_table(spark, d)
    back = jobs.csv_export(spark, d, out_dir=scratch_dir)
    assert back.columns == master.columns

    def trunc(r):
        return tuple(v.replace(microsecond=0) if hasattr(v, "microsecond") else v for v in r)
    assert sorted(map(trunc, back.collect()), key=str) == sorted(map(trunc, master.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_profile(spark, scale):
    d = sf_dir(scale)
    expected = []
    for f in ref.inventory(d):
        header, records = ref.header_and_records(f)
        if header is None:
            continue
        for i, n in enumerate(header):
            vals = [r[i] if i < len(r) else None for r in records]
            present = [v for v in vals if v is not None]
            expected.append((f["path"], i + 1, n, len(records), sum(v == "" for v in vals),
                             sum(v is None for v in vals), len({v for v in present if v != ""}),
                             max((len(v) for v in present), default=None),
                             ref.inferred(vals, bool(records))))
    assert rows(jobs.column_profile(spark, d)) == sorted(expected, key=str)
