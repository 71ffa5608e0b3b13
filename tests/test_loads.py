"""Tests for CSV extracts, till file ingestion and the catalog."""

from __future__ import annotations

import gzip
import os
from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql.functions import spark_partition_id

from storelens.operators.conform import bronze_ingest
from storelens.operators.derive import to_till_layout
from storelens.operators.till import validate_till_lines
from storelens.plans.loads import ManifestEntry, load_named_table, load_from_manifest
from storelens.plans.promotion import read_bronze
from storelens.plans.till_ingest import TillIngest
from storelens.queries import layers, sales
from storelens.queries.snapshot import FEEDS, star
from storelens.schema import (
    BRONZE_SCHEMAS,
    EXTRACT_SCHEMAS,
    STAR_SCHEMAS,
    TILL_LINES_SCHEMA,
)
from storelens.sources.catalog import (
    LAYERS,
    Warehouse,
    create_layers,
    describe_layer,
    register_layer,
    run_sql,
)
from storelens.sources.csv import read_csv, write_csv, export_tables
from storelens.sources.revisable import JournaledTable
from storelens.sources.text import read_numbered_lines
from tests.support import (
    TILL_HEADER,
    assert_rows,
    collect_multiset,
    counting_rows,
    connect_duckdb,
    make_mini_star,
    get_physical_plan,
    stopped_at,
    table,
)

VALID_LINE = "T00000001,1,2,2025-05-01,9,3,1.5,4.50,SALE"


def make_till_lines(**files):
    rows = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    return table(TILL_LINES_SCHEMA, rows=rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        'a "b", c',
        '"',
        "x\\",
        '\\"',
        "#c",
        "null",
        "竹😀",
        None,
    ]
    df = table(
        "a string, price decimal(8,2), b string", rows=[(v, 0.1, v) for v in values] * 2
    )
    write_csv(table("old int", rows=[(1,)]), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert collect_multiset(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_multiset(df)
    assert collect_multiset(read_csv(spark, str(tmp_path))) == collect_multiset(df)


def test_exported_sales_round_trip_with_two_decimal_places(spark, awkward, tmp_path):
    tables = star(spark, awkward)
    lines = to_till_layout(tables.fact_transactions, tables.dim_date)
    write_csv(lines, str(tmp_path))
    assert collect_multiset(
        read_csv(spark, str(tmp_path), EXTRACT_SCHEMAS["fact_transactions"])
    ) == collect_multiset(lines)
    text = "".join(part_file.read_text() for part_file in tmp_path.glob("part-*"))
    assert text.startswith(TILL_HEADER) and ",9,1,10.00,10.00,SALE\n" in text


def test_gzip_extract_matches_plain_csv_at_under_half_the_size(spark, tmp_path):
    lines = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS transaction_id",
        "20240101 + id div 1000 AS date_id",
        "pmod(hash(id), 150) AS store_id",
        "100000 + pmod(hash(id, 1), 2000) AS product_id",
        "CAST(pmod(hash(id, 2), 9999) / 100 AS decimal(8,2)) AS unit_price",
        "id % 7 = 0 AS is_promotion",
    )
    write_csv(lines, f"{tmp_path}/plain")
    export_tables({"sales": lines}, str(tmp_path))
    (plain_file,), (gzip_file,) = tmp_path.glob("plain/part-*"), tmp_path.glob(
        "sales.csv/part-*"
    )
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 2
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()


def test_gzip_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        'a "b", c',
        '"',
        "x\\",
        "\na,b\n",
        "竹😀",
        None,
    ]
    df = table("a string, b string", rows=[("a", "b"), *((v, v) for v in values)] * 2)
    export_tables({"texts": df}, str(tmp_path))
    assert {part_file.suffix for part_file in tmp_path.glob("texts.csv/part-*")} == {
        ".gz"
    }
    assert collect_multiset(
        read_csv(spark, f"{tmp_path}/texts.csv", df.schema)
    ) == collect_multiset(df)


def test_single_partition_export_is_read_in_parallel(spark, tmp_path):
    export_tables({"ids": spark.range(600_000, numPartitions=1)}, str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    df = read_csv(session, f"{tmp_path}/ids.csv", "id bigint")
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 300_000


@pytest.fixture
def small_splits(spark):
    """Return a session with 200-byte input splits, so small files span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    return session


@pytest.mark.parametrize("spanning", [False, True])
def test_read_csv_handles_line_endings_and_blank_lines_at_any_split_size(
    spark, small_splits, tmp_path, spanning
):
    raw_to_parsed = {
        "x": "x",
        '"a ""b"""': 'a "b"',
        " y ": " y ",
        '"z\r"': "z\r",
        "": None,
    }
    if spanning:
        multiline_value = "line\n" * 100
        raw_to_parsed |= {
            '"x\r\ny"': "x\r\ny",
            '"\n \nid,name\n"': "\n \nid,name\n",
            f'"{multiline_value}"': multiline_value,
        }
    line_endings = ["\n", "\r\n", "\n\n", "\r\n   \r\n"]
    records = list(enumerate(product(raw_to_parsed, line_endings)))
    text = "id,name\r\n" + "".join(
        f"{row_id},{field}{ending}" for row_id, (field, ending) in records
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    (tmp_path / "small.csv").write_bytes('\ufeff"id",name\n-1,last'.encode())
    expected = [
        (-1, "last"),
        *((row_id, raw_to_parsed[field]) for row_id, (field, _) in records),
    ]
    for session in (spark, small_splits):
        assert_rows(
            read_csv(session, str(tmp_path), "id int, name string"), "", expected
        )


@pytest.mark.parametrize("name", ['"a ""b"""', '"two\nlines"'])
def test_large_file_among_small_files_is_read_in_parallel(small_splits, tmp_path, name):
    rows = [f"{row_id},{name if row_id == 7 else 'x'}\n" for row_id in range(200)]
    (tmp_path / "large.csv").write_text("id,name\n" + "".join(rows))
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text("id,name\n")
    df = read_csv(small_splits, str(tmp_path), "id int, name string")
    partition_by_id = dict(df.select("id", spark_partition_id()).collect())
    assert (
        sorted(partition_by_id) == list(range(200))
        and len(set(partition_by_id.values())) >= 5
    )


def test_data_row_matching_header_is_preserved(spark, tmp_path):
    (tmp_path / "words.csv").write_text("a,b\na,b\nc,d\n")
    assert_rows(read_csv(spark, str(tmp_path)), "a b", [("a", "b"), ("c", "d")])


def test_unbalanced_quote_does_not_silently_drop_rows(spark, tmp_path):
    (tmp_path / "pots.csv").write_text('id,name\n1,5" pot\n2,x\n3,7" pot\n')
    assert_rows(read_csv(spark, str(tmp_path)), "name", zip(['5" pot', "x", '7" pot']))
    (tmp_path / "more.csv").write_text('id,name\n4,"two\nlines"\n')
    with pytest.raises(Exception, match="unbalanced quotes"):
        read_csv(spark, str(tmp_path))


def test_schema_inference_is_lossless(spark, tmp_path):
    text = "a,b,c,d,e,f,g\n1,3000000000,1.5,true,2025-01-02,007,\n,1,2,FALSE,,8,\n"
    (tmp_path / "values.csv").write_text(text)
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["int", "bigint", "double", "boolean", "date", "string", "string"]


def test_schema_inference_needs_no_extra_scan(spark, tmp_path):
    rows = "".join(f'{row_id},"a, ""b"""\n' for row_id in range(999))
    (tmp_path / "names.csv").write_text(f"id,name\n{rows}0.5,\n")
    with counting_rows(spark, tmp_path) as counts:
        df = read_csv(spark, f"{tmp_path}/names.csv")
    assert df.dtypes == [("id", "double"), ("name", "string")]
    assert 1000 < counts["read"] < 1100


def test_multiline_records_are_not_reshuffled_after_schema_inference(spark, tmp_path):
    (tmp_path / "names.csv").write_text('id,name\n1,"two\nlines"\n')
    assert "Exchange" not in get_physical_plan(read_csv(spark, str(tmp_path)))


@pytest.mark.parametrize("size", [2, 3])
def test_mixed_types_widen_or_fall_back_to_string(spark, tmp_path, size):
    values = [
        "1",
        "3000000000",
        "1e999",
        "True",
        "2025-01-02",
        "2025-01-02 03:04",
        "2025-02-30",
    ]
    widened_types = {
        ("1", "3000000000"): "bigint",
        ("1", "1e999"): "double",
        ("2025-01-02", "2025-01-02 03:04"): "timestamp",
    }
    columns = list(combinations(values, size))
    header = ",".join(f"mix{i}" for i in range(len(columns)))
    for file_index, row in enumerate(zip(*columns)):
        (tmp_path / f"{file_index}.csv").write_text(f"{header}\n{','.join(row)}\n")
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == [widened_types.get(column, "string") for column in columns]


@pytest.mark.parametrize(
    ("text", "kind", "ids"),
    [
        ("", "string", []),
        (",\n \n,\n", "string", [None, None]),
        ("1,a\r\n1,a\n,b\n", "int", [1, 1, None]),
        ("1,a\n9999999999999999999,b\n", "string", ["1", "9999999999999999999"]),
        ("1,a\nid,name\n", "string", ["1", "id"]),
        ('1,a\n2.5,5" pot\n', "double", [1, 2.5]),
        ('1,a\n2.5,"two\nlines"\n', "double", [1, 2.5]),
        ('2.5,a\n1,"two\nlines"\n', "double", [2.5, 1]),
        ('3000000000,a\n2,"b\n' + "no,row\n" * 50 + 'c"\n', "bigint", [3000000000, 2]),
    ],
)
def test_schema_inference_uses_all_and_only_data_records(
    small_splits, tmp_path, text, kind, ids
):
    (tmp_path / "names.csv").write_bytes(f"id,name\n{text}".encode())
    df = read_csv(small_splits, str(tmp_path))
    assert df.dtypes == [("id", kind), ("name", "string")]
    assert_rows(df, "id", zip(ids))


def test_schema_inference_validates_every_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,name\n1,a\n")
    (tmp_path / "late.csv").write_text('\n \nid,name\n2.5,"b\nc"\n')
    assert_rows(read_csv(spark, str(tmp_path)), "", [(1, "a"), (2.5, "b\nc")])
    (tmp_path / "bare.csv").write_text("3,d\n")
    with pytest.raises(ValueError, match="bare.csv does not start with the header"):
        read_csv(spark, str(tmp_path))


def test_schema_inference_fails_on_wrong_field_count(spark, tmp_path):
    (tmp_path / "names.csv").write_text(
        "id,name\n1,a\n2,b,surplus\n"
    )  # Synthetic malformed record
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path))


def test_manifest_load_overwrites_tables_and_skips_missing_files(
    spark, tmp_path, caplog
):
    for name in ("stores", "days"):
        table("old string", rows=[("kept",)]).write.parquet(f"{tmp_path}/bronze/{name}")
    (tmp_path / "stores.csv").write_bytes(b"id,name\r\n1,Alpha\r\n1,Alpha\r\n")
    manifest = [
        ManifestEntry(f"{tmp_path}/stores.csv", "stores", "id int, name string"),
        ManifestEntry(f"{tmp_path}/days.csv", "days"),
    ]
    for _ in range(2):
        report = load_from_manifest(spark, manifest, f"{tmp_path}/bronze")
        assert_rows(
            report, "status rows_loaded", [("LOADED", 2), ("MISSING", 0), ("TOTAL", 2)]
        )
    assert "days.csv not found" in caplog.text
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bronze/stores"), "id name", [(1, "Alpha")] * 2
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/bronze/days"), "old", [("kept",)])


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("name,id\nAlpha,1\n", "header"),
        ("number\n2\n", "header"),
        ("id,name\none,Alpha\n", "MALFORMED_RECORD"),
        ("id,name\n2,Beta,surplus\n", "MALFORMED_RECORD"),
        ("id,name\n2,Beta\n3,Gamma\nlast,Delta\n", "MALFORMED_RECORD"),
    ],
)
def test_invalid_header_or_value_fails_load_and_preserves_table(
    spark, tmp_path, text, error
):
    table("id int", rows=[(1,)]).write.parquet(f"{tmp_path}/bronze/stores")
    (tmp_path / "stores.csv").write_text(text)
    manifest = [
        ManifestEntry(f"{tmp_path}/stores.csv", "stores", "id int, name string")
    ]
    with pytest.raises(Exception, match=error):
        load_from_manifest(spark, manifest, f"{tmp_path}/bronze")
    assert_rows(spark.read.parquet(f"{tmp_path}/bronze/stores"), "id", [(1,)])
    assert os.listdir(tmp_path / "bronze") == ["stores"]


@pytest.mark.parametrize(("kind", "passes"), [("decimal(8,2)", 1), ("string", 2)])
def test_load_scans_numeric_csv_once_and_string_csv_twice_without_reading_target(
    spark, tmp_path, kind, passes
):
    df = spark.range(1000, numPartitions=3).selectExpr(
        "id", f"CAST(id AS {kind}) AS price"
    )
    export_tables({"a+b 100%": df}, str(tmp_path))
    manifest = [
        ManifestEntry(f"{tmp_path}/a+b 100%.csv", "sales", f"id bigint, price {kind}")
    ]
    with counting_rows(spark, tmp_path) as counts:
        report = load_from_manifest(spark, manifest, f"{tmp_path}/bronze")
    assert counts == {"read": passes * 1003, "written": 1000}
    assert_rows(report, "rows_loaded", [(1000,)] * 2)
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/bronze/sales")
    ) == collect_multiset(df)


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([], []),
        (["1,2\n"], []),
        (["", "1,2", "\n \n1,2\n3,4\n"], [(3, 4)]),
        (['\ufeff"1",2\r\n,\r\n \r\n"3",\n\n,4'], [(None, None), (3, None), (None, 4)]),
        (["1,2\n" + "3,4\n" * 200] * 2, [(3, 4)] * 400),
        (["1,2\n3,4\n1,2\n", "1,2\n"], [(3, 4), (1, 2)]),
    ],
)
def test_numeric_extract_edge_cases_load_all_rows(
    small_splits, tmp_path, files, expected
):
    (tmp_path / "weeks").mkdir()
    for i, text in enumerate(files):
        (tmp_path / f"weeks/{i}.csv").write_bytes(text.encode())
    manifest = [ManifestEntry(f"{tmp_path}/weeks", "weeks", "`1` int, `2` int")]
    report = load_from_manifest(small_splits, manifest, f"{tmp_path}/bronze")
    assert_rows(report, "rows_loaded", [(len(expected),)] * 2)
    assert_rows(small_splits.read.parquet(f"{tmp_path}/bronze/weeks"), "", expected)


def test_zero_byte_gzip_file_is_skipped(spark, tmp_path):
    export_tables({"ids": spark.range(5)}, str(tmp_path))
    (tmp_path / "ids.csv/empty.csv.gz").touch()
    manifest = [ManifestEntry(f"{tmp_path}/ids.csv", "ids", "id bigint")]
    assert_rows(
        load_from_manifest(spark, manifest, f"{tmp_path}/bronze"),
        "rows_loaded",
        [(5,)] * 2,
    )


# The malformed extracts are synthetic test data.
@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("size,id\n2,3\n", "does not start with the header"),
        ("2,3\nid,size\n", "does not start with the header"),
        ("id,size\n2,3\nid,size\n", "MALFORMED_RECORD"),
        ("id,size\n2,many\n", "MALFORMED_RECORD"),
        ("id,size\n2,3\r4,5\n", "MALFORMED_RECORD"),
        ('id,size\n2,"3\n4"\n', "MALFORMED_RECORD"),
        ('id,size\n2,"3\n', "unbalanced quotes"),
    ],
)
def test_malformed_numeric_extract_fails_load_and_preserves_table(
    spark, tmp_path, text, error
):
    table("id int", rows=[(1,)]).write.parquet(f"{tmp_path}/bronze/stores")
    export_tables({"stores": table("id int, size int", rows=[(8, 9)])}, str(tmp_path))
    (tmp_path / "stores.csv/late.csv").write_bytes(text.encode())
    manifest = [ManifestEntry(f"{tmp_path}/stores.csv", "stores", "id int, size int")]
    with pytest.raises(Exception, match=error):
        load_from_manifest(spark, manifest, f"{tmp_path}/bronze")
    assert_rows(spark.read.parquet(f"{tmp_path}/bronze/stores"), "id", [(1,)])
    assert os.listdir(tmp_path / "bronze") == ["stores"]


def test_star_csv_load_with_inferred_schema_preserves_data(spark, awkward):
    connection = connect_duckdb(awkward)
    column_stats = layers.star_csv_load(spark, awkward).collect()
    assert len(column_stats) == sum(
        len(connection.table(name).columns) for name in STAR_SCHEMAS
    )
    for row in column_stats:
        values = connection.table(row.table_name).to_arrow_table()[row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.null_count)
        strings = values.drop_null().to_pylist() if values.type == "string" else None
        assert row.text_length == (strings and sum(map(len, strings)))


def test_conform_bronze_renames_columns_and_preserves_values(spark, awkward):
    source_columns = {
        "store_format": "format",
        "store_size_sqft": "size_sqft",
        "open_date": "opening_date",
        "unit_cost": "cost_price",
        "hours_scheduled": "contracted_hours",
        "hours_worked": "actual_hours",
    }
    column_stats = layers.conform_bronze(spark, awkward).collect()
    assert len(column_stats) == 48 and "fiscal_week" not in {
        row.column_name for row in column_stats
    }
    feeds = {
        name: connect_duckdb(awkward).table(feed).df() for name, feed in FEEDS.items()
    }
    for row in column_stats:
        feed, name = feeds[row.table_name], source_columns.get(
            row.column_name, row.column_name
        )
        if name == "date_id":
            (name,) = feed.filter(like="_date")
        values = feed.reindex(columns=[name])[name]
        assert row[2:] == (len(feed), values.isna().sum(), values.nunique())


def test_bronze_ingest_casts_columns_and_adds_utc_load_timestamp():
    raw_df = table(
        TILL_HEADER.replace(",", " string,") + " string", rows=[VALID_LINE.split(",")]
    )
    loaded_at = datetime.fromisoformat("2025-06-01T00:30+01:00")
    bronze_df = bronze_ingest(raw_df, "fact_transactions", loaded_at)
    assert bronze_df.dtypes == table(BRONZE_SCHEMAS["fact_transactions"]).dtypes
    assert_rows(
        bronze_df,
        "load_timestamp data_quality_flag",
        [("2025-05-31 23:30:00", "PENDING")],
    )


@pytest.fixture
def empty_catalog(spark):
    for layer in LAYERS:
        spark.sql(f"DROP SCHEMA IF EXISTS {layer} CASCADE")


@pytest.mark.usefixtures("empty_catalog")
def test_catalog_resolves_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(os.path.relpath(tmp_path / "the chain's data"))
    make_mini_star().dim_store.write.parquet(f"{warehouse.gold}/dim_store")
    create_layers(spark, warehouse)
    register_layer(spark, warehouse, "gold")
    spark.sql(
        "INSERT INTO bronze.dim_store (store_id) SELECT store_id FROM gold.dim_store"
    )
    assert spark.read.parquet(f"{warehouse.bronze}/dim_store").count() == 3


@pytest.mark.usefixtures("empty_catalog")
def test_create_layers_is_idempotent(spark, tmp_path):
    create_layers(spark, Warehouse(str(tmp_path)))
    spark.sql("INSERT INTO bronze.fact_transactions (transaction_id) VALUES ('T1')")
    create_layers(spark, Warehouse(str(tmp_path)))
    (row,) = spark.read.parquet(f"{tmp_path}/bronze/fact_transactions").collect()
    assert row.data_quality_flag == "PENDING" and row.load_timestamp is not None
    assert all(map(spark.catalog.databaseExists, LAYERS))
    columns = collect_multiset(describe_layer(spark, "bronze"))
    assert columns.total() == 54
    assert ("fact_transactions", 10, "load_timestamp", "timestamp") in columns
    assert ("fact_labour", 4, "contracted_hours", "decimal(6,1)") in columns


@pytest.mark.usefixtures("empty_catalog")
def test_each_load_is_immediately_visible_to_sql(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path))
    extract_path = tmp_path / "stores.csv"
    create_layers(spark, warehouse)
    assert spark.table("bronze.dim_store").isEmpty()
    for text, schema, expected in (
        ("store_id\n1\n2\n", "store_id bigint", [(1,), (2,)]),
        ("store_id\n3\n", "store_id bigint", [(3,)]),
        ("name,size\nAlpha,9\n", "name string, size int", [("Alpha", 9)]),
    ):
        extract_path.write_text(text)
        load_named_table(
            spark,
            ManifestEntry(str(extract_path), "dim_store", schema),
            warehouse,
            "bronze",
        )
        assert_rows(spark.sql("SELECT * FROM bronze.dim_store"), "", expected)
    with pytest.raises(ValueError, match="bronze layer lies at"):
        create_layers(spark, Warehouse(f"{tmp_path}/another"))


def test_adhoc_sql_allows_duplicate_column_names(spark, awkward):
    query = "SELECT * FROM fact_labour l JOIN dim_store s ON l.store_id = s.store_id"
    result = sales.adhoc_sql(spark, awkward, query)
    assert result.columns.count("store_id") == 2 and not result.isEmpty()
    assert dict(result.dtypes)["total_labour_cost"] == "double"


def test_run_sql_can_query_all_star_tables():
    count_expr = " + ".join(f"(SELECT count(*) FROM {name})" for name in STAR_SCHEMAS)
    assert_rows(
        run_sql(make_mini_star(), f"SELECT {count_expr}, '{{braces}}'"),
        "",
        [(752, "{braces}")],
    )


def test_invalid_till_lines_report_first_rejection_reason():
    # The malformed lines are synthetic test data.
    expected_by_line = {
        VALID_LINE: (None, None),
        '"T1"," 1 ",,"",-0,007,999999.99,-5,"A ""B"", C"': (None, None),
        VALID_LINE + ",": ("BAD_SHAPE", None),
        VALID_LINE.replace("SALE", 'SA"LE'): ("BAD_SHAPE", None),
        VALID_LINE.replace("SALE", '"' + 'a""' * 50_000 + '"'): (
            "BAD_VALUE",
            "transaction_type",
        ),
        VALID_LINE.replace("05-01,9", "02-30,x"): ("BAD_VALUE", "transaction_date"),
        VALID_LINE.replace(",3,", ",2147483648,"): ("BAD_VALUE", "quantity"),
        VALID_LINE.replace("1.5", "1.505"): ("BAD_VALUE", "unit_price"),
        TILL_HEADER: ("BAD_VALUE", "transaction_id"),
    }
    files = make_till_lines(
        good=[TILL_HEADER, " ", *expected_by_line], bad=[TILL_HEADER.upper(), "x"]
    )
    expected = [(text, *outcome) for text, outcome in expected_by_line.items()]
    expected.append(("x", "BAD_HEADER", None))
    assert_rows(
        validate_till_lines(files.union(files)), "line_text reason bad_column", expected
    )


def test_till_files_load_exactly_once_after_crash_and_redelivery(spark, tmp_path):
    ingest = TillIngest(spark, Warehouse(str(tmp_path)))
    monday = [TILL_HEADER, VALID_LINE, VALID_LINE, "x"]
    tuesday = [TILL_HEADER, VALID_LINE]
    ingest.load(make_till_lines(monday=monday))
    with stopped_at(JournaledTable, "record"):
        ingest.load(make_till_lines(tuesday=tuesday))
    assert_rows(ingest.lines(), "file_name", [("monday",)] * 2)
    ingest.load(make_till_lines(monday=monday, tuesday=tuesday, closed=[TILL_HEADER]))
    expected = [("monday", 2, 1, 9), ("tuesday", 1, 0, 4.5), ("closed", 0, 0, 0)]
    assert_rows(ingest.file_report(), "", expected)


def test_read_bronze_unions_extract_and_till_sales(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path))
    TillIngest(spark, warehouse).load(make_till_lines(monday=[TILL_HEADER, VALID_LINE]))
    assert read_bronze(spark, warehouse).fact_transactions.count() == 1
    extract = table(BRONZE_SCHEMAS["fact_transactions"], "transaction_id", [("T2",)])
    extract.write.parquet(f"{warehouse.bronze}/fact_transactions")
    sales = read_bronze(spark, warehouse).fact_transactions
    assert sales.dtypes == extract.dtypes
    assert_rows(sales, "transaction_id", [("T00000001",), ("T2",)])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    long_file = [f"line {i}" if i % 9 else "" for i in range(400)]
    files = {"long day.csv": long_file, "b.csv": ["x"], "a+b 100%.csv": ["y"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    assert collect_multiset(
        read_numbered_lines(session, str(tmp_path))
    ) == collect_multiset(make_till_lines(**files))
