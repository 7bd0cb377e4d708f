import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.sources import csv_files, landing, tables

from .conftest import bag

LANDED = dt.datetime(2030, 1, 2, 3, 4, 5)


def split_in_python(line: str) -> list[str]:
    """Plain-Python CSV field splitter following the same rules: a field that
    starts with a quote runs to its closing quote (doubled quotes inside) and
    must end at a comma or the line's end; otherwise it is taken as written."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    value.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    value.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(value))
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def lines_df(spark, files):
    rows = [
        (path, no, text, LANDED)
        for path, content in files.items()
        for no, text in enumerate(content, start=1)
    ]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string, landed_at timestamp_ntz")


# Made-up landed files covering each line rule.
FILES = {
    "landing/sales/2030-01/sales_a.csv": [
        "\ufeffMonth,Region,Target_Revenue,Gross_Sale,Sales_Cost\r",
        '2030-01-01,"Hawke\'s Bay, North",10,20.5,-3.25\r',
        '2030-02-01,"Say ""hi""",,,\r',
        "\r",
        ",,,,\r",
    ],
    "landing/sales/2030-01/sales_b.csv": [
        "MONTH,REGION,TARGET_REVENUE,GROSS_SALE,SALES_COST",
        "2030-01-01,X,1,2,3",
        "01/10/2026,X,1,2,3",
        "2030-01-01,X,1,2",
        "2030-01-01,X, 1,2,3",
    ],
    "landing/sales/2030-01/sales_c.csv": [
        " Month,Region,Target_Revenue,Gross_Sale,Sales_Cost",
        "2030-01-01,X,1,2,3",
    ],
    "landing/stores/2030-01/store_pct_a.csv": [
        "store_id,region,lat,long,pct",
        "7,North West,1.5e1,-2,0.25",
        "99999999999999999999,North West,1,2,0.25",
    ],
    "landing/stores/2030-01/store_pct_b.csv": [
        "store_id,region,lat,long,pct",
        "8,North West,-41.25,174.75,1",
        "",
    ],
}


def test_splitter_matches_python_on_hand_lines(spark):
    samples = ["", "a", "a,", ",a", "a,,b", '"x,y",z', '"a""b",c', '"ab"c,d', '"a"",b', ",,", '""', '"",""', " a , b"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.f for r in df.select(landing.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [split_in_python(s) for s in samples]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_splitter_matches_python_on_landed_lines(spark, request, which):
    lines = tables.landing_lines(spark, request.getfixturevalue(which))
    prep = landing.prepared(lines).select("line_no", "text", "fields").collect()
    for r in prep:
        assert r.fields == split_in_python(r.text), r.text


def test_statuses(spark):
    status = {(r.file_path.split("/")[-1], r.line_no): r.status for r in landing.line_status(lines_df(spark, FILES)).collect()}
    assert status[("sales_a.csv", 1)] == "header_ok"
    assert [status[("sales_a.csv", i)] for i in (2, 3, 4, 5)] == ["ok", "ok", "blank", "ok"]
    assert [status[("sales_b.csv", i)] for i in (1, 2, 3, 4, 5)] == ["header_ok", "ok", "bad_value", "bad_fields", "bad_value"]
    assert [status[("sales_c.csv", i)] for i in (1, 2)] == ["header_bad", "skipped"]
    assert [status[("store_pct_a.csv", i)] for i in (2, 3)] == ["ok", "bad_value"]
    assert [status[("store_pct_b.csv", i)] for i in (2, 3)] == ["ok", "blank"]


def test_load_accepts_whole_files_only(spark):
    result = landing.load_files(lines_df(spark, FILES), landing.SALES)
    rows = sorted(result.rows.collect(), key=lambda r: r.line_no)
    assert {r.file_path.split("/")[-1] for r in rows} == {"sales_a.csv"}
    first, second, blank = rows
    assert (first.region, float(first.gross_sale), float(first.sales_cost)) == ("Hawke's Bay, North", 20.5, -3.25)
    assert (second.region, second.target_revenue) == ('Say "hi"', None)
    assert (blank.month, blank.region) == (None, None)
    rejected = {r.file_path.split("/")[-1]: r.reason for r in result.rejected.collect()}
    assert rejected == {"sales_b.csv": "bad_lines", "sales_c.csv": "bad_header"}
    stores = landing.load_files(lines_df(spark, FILES), landing.STORES).rows.collect()
    assert [(r.store_id, r.lat, r.lon, r.pct) for r in stores] == [(8, -41.25, 174.75, 1.0)]


def test_scan_names_fields_by_header(spark):
    files = {"landing/sales/x.csv": ["Month,Region", "a,b,c", "", " d ,"]}
    got = [(r.line_no, r.field_no, r.name, r.value) for r in landing.scan_fields(lines_df(spark, files)).orderBy("line_no", "field_no").collect()]
    assert got == [(2, 1, "Month", "a"), (2, 2, "Region", "b"), (2, 3, None, "c"), (4, 1, "Month", " d "), (4, 2, "Region", "")]


def test_manifest(spark):
    rows = {r.file_path.split("/")[-1]: r for r in landing.manifest(lines_df(spark, FILES)).collect()}
    a, b, c = rows["sales_a.csv"], rows["sales_b.csv"], rows["sales_c.csv"]
    assert (a.lines, a.data_lines, a.bad_lines, a.accepted) == (5, 3, 0, True)
    assert (a.first_month, a.last_month) == (dt.date(2030, 1, 1), dt.date(2030, 2, 1))
    assert (b.data_lines, b.bad_lines, b.accepted, b.first_month) == (4, 3, False, None)
    assert (c.data_lines, c.bad_lines, c.accepted) == (0, 0, False)
    assert rows["store_pct_b.csv"].first_month is None


def test_schema_rows(spark):
    got = [tuple(r) for r in landing.schema_rows(lines_df(spark, FILES), landing.STORES).collect()]
    assert got == [(1, "store_id", "bigint"), (2, "region", "string"), (3, "lat", "double"), (4, "lon", "double"), (5, "pct", "double")]


def test_load_counts_match_statuses(spark, odd):
    lines = tables.landing_lines(spark, odd)
    status = landing.line_status(lines)
    verdicts = landing.file_verdicts(status)
    ok = status.where(F.col("status") == "ok").join(verdicts.where("accepted"), "file_path", "left_semi")
    for kind in (landing.SALES, landing.STORES):
        loaded = landing.load_files(lines, kind).rows
        assert loaded.count() == ok.where(F.col("kind") == kind.name).count()


def test_csv_files_round_trip_and_strictness(spark, hand_sales, tmp_path):
    folder = csv_files.write_csv(hand_sales, str(tmp_path / "sales"), landing.SALES)
    loaded = csv_files.load_csv(spark, [folder], landing.SALES, "test_round_trip")
    assert bag(loaded.collect()) == bag(hand_sales.collect())
    again = csv_files.load_csv(spark, [folder], landing.SALES, "test_round_trip")
    assert again.count() == hand_sales.count()
    bad = tmp_path / "bad.csv"
    bad.write_text("Month,Region,Target_Revenue,Gross_Sale,Sales_Cost\n2030-01-01,X,abc,1,1\n")
    with pytest.raises(Exception):
        csv_files.load_csv(spark, [str(bad)], landing.SALES, "test_bad").collect()
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("Region,Month,Target_Revenue,Gross_Sale,Sales_Cost\nX,2030-01-01,1,1,1\n")
    with pytest.raises(ValueError):
        csv_files.infer_schema(spark, [str(swapped)], landing.SALES)


def test_splitter_round_trips_csv_written_by_python(spark):
    import csv
    import io
    import random

    rng = random.Random(11)
    alphabet = ['a', 'Z', ' ', ',', '"', "'", '/', '.', 'é', 'Ł', '0', '-', '\t']
    records = []
    for _ in range(400):
        width = rng.randint(1, 7)
        records.append(["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(width)])
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", landing.split_fields(F.col("line")).alias("f")).collect()}
    for i, rec in enumerate(records):
        if lines[i] == "":
            continue
        assert got[i] == rec, lines[i]


SALES_NAMES = ["month", "region", "target_revenue", "gross_sale", "sales_cost"]
STORE_NAMES = ["store_id", "region", "lat", "long", "pct"]


def value_ok_in_python(value: str, kind: str, position: int) -> bool:
    import re

    if value == "":
        return True
    if kind == "sales":
        if position == 0:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                return False
            try:
                dt.date.fromisoformat(value)
                return True
            except ValueError:
                return False
        if position == 1:
            return True
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value)) and abs(float(value)) < 1e16
    if position == 0:
        return bool(re.fullmatch(r"-?[0-9]+", value)) and -(2**63) <= int(value) < 2**63
    if position == 1:
        return True
    return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value))


def statuses_in_python(rows):
    """Line statuses computed line by line in plain Python."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, {})[r.line_no] = r.line
    out = {}
    for path, lines in by_file.items():
        kind = path.split("/")[1]
        expected = SALES_NAMES if kind == "sales" else STORE_NAMES if kind == "stores" else None
        header_ok = False
        if 1 in lines:
            text = lines[1].removeprefix("\ufeff").rstrip("\r")
            header_ok = expected is not None and [f.lower() for f in split_in_python(text)] == expected
            out[(path, 1)] = "header_ok" if header_ok else "header_bad"
        for no, line in lines.items():
            if no == 1:
                continue
            text = line.rstrip("\r")
            if not header_ok:
                status = "skipped"
            elif text == "":
                status = "blank"
            else:
                fields = split_in_python(text)
                if len(fields) != 5:
                    status = "bad_fields"
                elif all(value_ok_in_python(f, kind, i) for i, f in enumerate(fields)):
                    status = "ok"
                else:
                    status = "bad_value"
            out[(path, no)] = status
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_statuses_match_python(spark, request, which):
    lines = tables.landing_lines(spark, request.getfixturevalue(which))
    want = statuses_in_python(lines.collect())
    got = {(r.file_path, r.line_no): r.status for r in landing.line_status(lines).collect()}
    assert got == want


def test_refresh_all_is_repeatable(spark, odd):
    from plancast.plans import landing as jobs

    first = {r.object: r.rows for r in jobs.refresh_all(spark, odd).collect()}
    second = {r.object: r.rows for r in jobs.refresh_all(spark, odd).collect()}
    assert first == second
    assert set(first) == {"sales", "stores", "revenue", "targets", "model"}
    lines = tables.landing_lines(spark, odd)
    sales = landing.load_files(lines, landing.SALES).rows
    assert first["sales"] == sales.count()
    assert first["stores"] == landing.load_files(lines, landing.STORES).rows.count()
    assert first["revenue"] == sales.where(F.col("gross_sale").isNotNull() & F.col("sales_cost").isNotNull()).count()
    assert first["targets"] == sales.where(
        F.col("target_revenue").isNotNull() & F.col("gross_sale").isNull() & F.col("sales_cost").isNull() & F.col("region").isNotNull()
    ).count()
    assert first["model"] == sales.where(
        F.col("gross_sale").isNotNull() & F.col("sales_cost").isNotNull() & F.col("region").isNotNull() & F.col("month").isNotNull()
    ).select("region").distinct().count()


def scan_in_python(rows):
    """Header-named fields of every data line, computed in plain Python."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, {})[r.line_no] = r.line
    out = set()
    for path, lines in by_file.items():
        header = split_in_python(lines[1].removeprefix("\ufeff").removesuffix("\r")) if 1 in lines else []
        for no, line in lines.items():
            if no == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            for i, value in enumerate(split_in_python(text)):
                out.add((path, no, i + 1, header[i] if i < len(header) else None, value))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_matches_python(spark, request, which):
    lines = tables.landing_lines(spark, request.getfixturevalue(which))
    got = landing.scan_fields(lines).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == scan_in_python(lines.collect())


def test_manifest_counts_match_python(spark, odd):
    lines = tables.landing_lines(spark, odd)
    statuses = statuses_in_python(lines.collect())
    per_file = {}
    for (path, _), status in statuses.items():
        per_file.setdefault(path, []).append(status)
    for r in landing.manifest(lines).collect():
        st_ = per_file[r.file_path]
        data = sum(s in ("ok", "bad_fields", "bad_value") for s in st_)
        bad = sum(s in ("bad_fields", "bad_value") for s in st_)
        assert (r.lines, r.data_lines, r.bad_lines) == (len(st_), data, bad)
        assert r.accepted == ("header_ok" in st_ and bad == 0)


def test_loaded_sales_rows_match_python(spark, odd):
    from decimal import Decimal

    lines = tables.landing_lines(spark, odd)
    rows = lines.collect()
    statuses = statuses_in_python(rows)
    files = {}
    for (path, _), status in statuses.items():
        files.setdefault(path, []).append(status)
    accepted = {p for p, st_ in files.items() if p.split("/")[1] == "sales" and "header_ok" in st_
                and not any(s in ("bad_fields", "bad_value") for s in st_)}
    want = set()
    for r in rows:
        if r.file_path in accepted and statuses[(r.file_path, r.line_no)] == "ok":
            f = split_in_python(r.line.rstrip("\r"))
            month = dt.date.fromisoformat(f[0]) if f[0] else None
            money = [Decimal(v).quantize(Decimal("0.01")) if v else None for v in f[2:]]
            want.add((r.file_path, r.line_no, month, f[1] or None, *money))
    got = landing.load_files(lines, landing.SALES).rows.drop("landed_at").collect()
    assert {tuple(r) for r in got} == want


def test_files_load_once_into_a_filled_table(spark, odd):
    from plancast.plans import landing as jobs

    first = jobs.load_store_files(spark, odd, "filled_stores").count()
    assert jobs.load_store_files(spark, odd, "filled_stores").count() == spark.table("filled_stores").count() == first > 0


def test_quoted_field_of_thousands_of_characters(spark):
    name = 'x, ""y"" ' * 4000
    lines = lines_df(spark, {"landing/sales/2030-01/long.csv": ["Month,Region,Target_Revenue,Gross_Sale,Sales_Cost", f'2030-01-01,"{name}",1,2,3']})
    assert landing.load_files(lines, landing.SALES).rows.first().region == name.replace('""', '"')
