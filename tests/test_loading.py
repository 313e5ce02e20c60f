"""The file rules on real files. The corrupted records are made up for the tests."""

import csv
import datetime
import gzip
import io
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import collect_multiset, collect_rows, new_session, write_tables
from tillhouse.errors import RejectedFileError
from tillhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tillhouse.plans import loading
from tillhouse.plans import queries as plans
from tillhouse.plans.loading import load_file, load_folder
from tillhouse.quality import files as file_audits
from tillhouse.quality import queries as quality
from tillhouse.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.sources import archive, csv_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

DAY = datetime.date(2024, 7, 1)


def write_archive_tables(folder, header: str, record_texts: list[str]) -> str:
    """Write source tables whose archive contains a single customers file."""
    records = [(record_id, 1, text) for record_id, text in enumerate(record_texts)]
    return write_tables(
        folder, csv_files=[(1, DAY, "customers", header)], csv_records=records
    )


@pytest.fixture
def load(warehouse, tmp_path):
    def load_text(content: str | bytes, dataset=CUSTOMERS) -> list[tuple]:
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        count = load_file(warehouse, dataset, str(path))
        rows = collect_rows(warehouse.raw.read(dataset.name))
        assert len(rows) == count
        return rows

    return load_text


def test_columns_are_matched_by_name_and_missing_columns_are_null(load):
    rows = load(
        'CUSTOMER_STATE,"Customer_Id",customer_zip_code_prefix\n"NA",007,01037\n\n   \n na,8,"2.5"'
    )
    assert rows == [("007", None, 1037, None, None), ("8", None, 3, None, " na")]


def test_payments_have_no_primary_key_and_use_decimal_amounts(load):
    rows = load(
        "order_id,payment_installments,payment_value\n,1.0,1.005\n,1.0,1.005\n",
        PAYMENTS,
    )
    assert rows == [(None, None, None, 1, Decimal("1.01"))] * 2


def test_header_only_file_truncates_table(load):
    load("customer_id\nc1\n")
    assert load("customer_id") == []


@pytest.mark.parametrize(
    "content",
    [
        "\N{BYTE ORDER MARK}customer_id\nc1\nc2\n",
        "customer_id\r\nc1\r\n\r\nc2\r\n",
        "customer_id\nc1\r\nc2\r\n",
        "customer_id\r\nc1\nc2\n",
        "customer_id\rc1\rc2\r",
        "customer_id\rc1\n\r\nc2",
    ],
    ids=["byte order mark", "CRLF", "LF over CRLF", "CRLF over LF", "CR", "all three"],
)
def test_accepts_bom_and_mixed_line_endings(load, content):
    assert [row[0] for row in load(content)] == ["c1", "c2"]


def test_record_matching_header_is_loaded_as_data(load):
    assert sorted(row[0] for row in load("customer_id\nc1\ncustomer_id\n")) == [
        "c1",
        "customer_id",
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("", "empty"),
        ("\ncustomer_id\nc1", "header"),
        ("customer_id,segment\nc1,x", "header"),
        ("customer_id,CUSTOMER_ID\nc1,c1", "header"),
        ("customer_id, customer_city\nc1,x", "header"),
        ("customer_id,customer_city\nc1", "1 malformed"),
        ("customer_id,customer_city\nc1,x,", "1 malformed"),
        ('customer_id,customer_city\nc1,"x\nc2,y\n', "1 malformed"),
        ('customer_id,customer_city\nc1,x"y"\n', "1 malformed"),
        (b"customer_id,customer_city\nc1,s\xe3o\n", "1 malformed"),
        ("customer_id,customer_state\nc1,12345678901", "bad value.*customer_state"),
        (
            "customer_id,customer_zip_code_prefix\nc1,2147483647.5",
            "bad value.*customer_zip_code_prefix",
        ),
        ("customer_id,customer_city\nNULL,x", "without a key"),
        ("customer_city\nx", "without a key"),
        ('customer_id\nc1\n"c1"', "'c1' occurs in 2"),
    ],
)
def test_rejected_file_reports_reason_and_leaves_table_unchanged(
    load, warehouse, content, reason
):
    old_rows = load("customer_id\nold")
    with pytest.raises(RejectedFileError, match=reason):
        load(content)
    assert collect_rows(warehouse.raw.read("customers")) == old_rows
    assert warehouse.raw.unused_folders() == []


def write_source_files(folder, **contents: str) -> str:
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content)
    return str(folder)


def test_valid_file_after_rejected_file_is_not_committed_and_leaves_no_orphans(
    warehouse, tmp_path
):
    folder = write_source_files(
        tmp_path,
        customers="customer_id\nc\n",
        orders="order_id\no\no\n",
        payments="order_id\no\n",
    )
    assert [result.outcome for result in load_folder(warehouse, folder)] == [
        "loaded",
        "failed",
        "not_run",
    ]
    assert [
        warehouse.raw.read(name).count() for name in ("customers", "orders", "payments")
    ] == [1, 0, 0]
    assert warehouse.raw.unused_folders() == []


def test_infrastructure_error_commits_nothing(warehouse, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("the store is down")

    monkeypatch.setattr(loading, "_refuse_repeated_keys", raise_storage_error)
    folder = write_source_files(
        tmp_path, payments="order_id\no\n", orders="order_id\no\n"
    )
    with pytest.raises(OSError, match="down"):
        load_folder(warehouse, folder, datasets=[PAYMENTS, ORDERS])
    assert warehouse.raw.read("payments").count() == 0
    assert warehouse.raw.unused_folders() == []


def test_folder_of_part_files_loads_as_single_file(warehouse, tmp_path):
    parts_folder = tmp_path / "customers.csv"
    parts_folder.mkdir()
    (parts_folder / "0.csv").write_text("customer_id,customer_city\nc1,x\n")
    (parts_folder / "1.csv.gz").write_bytes(
        gzip.compress(b'customer_id,customer_city\nc2,"y\nz"\n')
    )
    assert load_file(warehouse, CUSTOMERS, str(parts_folder)) == 2
    (parts_folder / "2.csv").write_text("customer_city,customer_id\nx,c3\n")
    with pytest.raises(RejectedFileError, match="same header"):
        load_file(warehouse, CUSTOMERS, str(parts_folder))


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r"], ["\n", "\r", "\r\n"]])
def test_multiline_fields_are_preserved_across_input_splits(
    spark, tmp_path, monkeypatch, line_ends
):
    monkeypatch.setattr(csv_files, "_BLOCK_LINES", 7)
    rng = random.Random(3)
    tokens = [
        "a",
        "bb",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\n\n",
        " ",
        "customer_id,customer_city",
    ]
    cities = {
        f"c{i}": "x" + "".join(rng.choices(tokens, k=rng.randrange(4)))
        for i in range(300)
    }
    buffer = io.StringIO()
    for row in [("customer_id", "customer_city"), *cities.items()]:
        csv.writer(buffer, lineterminator=rng.choice(line_ends)).writerow(row)
    (tmp_path / "customers.csv").write_bytes(buffer.getvalue().encode())

    small_split_spark = new_session(
        spark,
        {"spark.sql.files.maxPartitionBytes": "211", MAX_GROUP_ROWS_SETTING: "50"},
    )
    warehouse = Warehouse(small_split_spark, str(tmp_path / "warehouse"))
    load_file(warehouse, CUSTOMERS, str(tmp_path / "customers.csv"))
    assert collect_multiset(
        warehouse.raw.read("customers").select("customer_id", "customer_city")
    ) == Counter(cities.items())


def write_cities(path, cities: dict[str, str]) -> None:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [("customer_id", "customer_city"), *cities.items()]
    )
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        (gzip.compress if path.suffix == ".gz" else bytes)(buffer.getvalue().encode())
    )


@pytest.mark.parametrize("parts", [1, 3])
def test_records_are_unaffected_by_parallelism_changes_during_load(
    spark, tmp_path, monkeypatch, parts
):
    cities = {
        f"c{i}": f"line {i}\nand more" if i % 3 else "one line" for i in range(120)
    }
    for part in range(parts):
        write_cities(
            tmp_path / "customers.csv" / f"{part}.csv",
            dict(list(cities.items())[part::parts]),
        )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    core_counts = itertools.cycle([1, 7, 2, 5])
    autoscaling_spark = new_session(
        spark, {"spark.sql.files.openCostInBytes": "1", parallelism_key: "4"}
    )

    def materialize_and_change_parallelism(*args):
        materialized_df = materialize(*args)
        autoscaling_spark.conf.set(parallelism_key, next(core_counts))
        return materialized_df

    monkeypatch.setattr(csv_files, "materialize", materialize_and_change_parallelism)
    warehouse = Warehouse(autoscaling_spark, str(tmp_path / "warehouse"))
    load_file(warehouse, CUSTOMERS, str(tmp_path / "customers.csv"))
    assert collect_multiset(
        warehouse.raw.read("customers").select("customer_id", "customer_city")
    ) == Counter(cities.items())


@pytest.mark.parametrize("last_city", ["one line", "two\nlines"])
def test_large_gzip_file_is_decompressed_once_and_parsed_in_parallel(
    spark, tmp_path, monkeypatch, last_city
):
    rng = random.Random(8)
    path = tmp_path / "customers.csv.gz"
    cities = {f"c{i}": rng.randbytes(20).hex() for i in range(20_000)} | {
        "last": last_city
    }
    write_cities(path, cities)
    monkeypatch.setattr(csv_files, "MIN_TASK_BYTES", 100_000)
    monkeypatch.setattr(csv_files, "MAX_TASK_BYTES", 100_000)
    monkeypatch.setattr(csv_files, "LINE_GROUP_BYTES", 50_000)
    small_split_spark = new_session(
        spark, {"spark.sql.files.maxPartitionBytes": "100000"}
    )

    file = csv_files.CsvFile.open(small_split_spark, str(path), CUSTOMERS)
    assert not file.seems_plain
    records_df = file.records()
    path.write_bytes(b"spoilt, so that a second look at the file would show")
    parsed_rows = collect_rows(
        records_df.selectExpr("spark_partition_id()", "customer_id", "customer_city")
    )
    assert Counter(row[1:] for row in parsed_rows) == Counter(cities.items())
    assert max(Counter(row[0] for row in parsed_rows).values()) < len(cities) / 5


@pytest.mark.parametrize(
    ("record", "fault", "reason"),
    [
        (
            'c0,"open' + "\nc1,x" * 900 + '\nclose",SP',
            "bad_value",
            "^1 record.* bad value.*customer_city$",
        ),
        (
            'c0,"open' + "\nc1,x" * 900 + '\nend","next\nline"',
            "bad_value",
            "^1 record.* bad value.*customer_city$",
        ),
        (
            'c0,"open' + "\nc1,x" * 900 + '\nclose"',
            "malformed",
            "^1 malformed record.s.$",
        ),
        (
            'c0,"open' + '\nc1,"x"' * 900 + '\nclose",SP',
            "malformed",
            "^1 malformed record.s.$",
        ),
    ],
    ids=["too long", "two fields", "too few fields", "stray quotes"],
)
def test_loader_and_audit_report_same_error_for_long_multiline_record(
    spark, load, tmp_path, record, fault, reason
):
    header = "customer_id,customer_city,customer_state"
    with pytest.raises(RejectedFileError, match=reason):
        load(f"{header}\n{record}\nc2,x,SP\n")
    folder = write_archive_tables(tmp_path / "tables", header, [record, "c2,x,SP"])
    assert collect_rows(
        quality.quarantine_bad_records(spark, folder).select("reason")
    ) == [(fault,)]


def test_multiline_record_beyond_sampled_head_is_reassembled(
    load, warehouse, monkeypatch
):
    monkeypatch.setattr(csv_files, "HEAD_BYTES", 40)
    rows = load(
        "customer_id,customer_city\n"
        + "".join(f"c{i},x\n" for i in range(9))
        + 'last,"a\r\nb"'
    )
    assert (len(rows), max(rows)) == (10, ("last", None, None, "a\r\nb", None))
    assert warehouse.raw.unused_folders() == []


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_crlf_file_with_multiline_fields_loads_in_one_pass(
    spark, tmp_path, monkeypatch, encoding
):
    monkeypatch.delattr(csv_files.CsvFile, "records")
    cities = {
        f"c{i}": ["São", "a\nb", 'a"\n,', "a\rb"][i % 4] + "x" * (i % 7)
        for i in range(300)
    }
    with (tmp_path / "customers.csv").open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([("customer_id", "customer_city"), *cities.items()])

    warehouse = Warehouse(
        new_session(spark, {"spark.sql.files.maxPartitionBytes": "211"}),
        str(tmp_path / "house"),
    )
    load_file(warehouse, CUSTOMERS, str(tmp_path / "customers.csv"))
    assert collect_multiset(
        warehouse.raw.read("customers").select("customer_id", "customer_city")
    ) == Counter(cities.items())


@pytest.mark.parametrize(
    ("rest", "cities"),
    [
        ("a,1\nb,2\r\n", ["1", "2"]),
        ('a,"1\r\n2"\r\n', ["1\r\n2"]),
        (
            "".join(f"a{i},1\n" for i in range(99)) + "b,2\r\nc,3",
            ["1"] * 99 + ["2", "3"],
        ),
    ],
    ids=["another ending", "CRLF in a field", "a long stretch without CRLF"],
)
def test_file_misdetected_as_crlf_delimited_loses_no_records(
    load, monkeypatch, rest, cities
):
    head = "customer_id,customer_city\r\nfirst,0\r\n"
    monkeypatch.setattr(csv_files, "HEAD_BYTES", len(head))
    monkeypatch.setattr(csv_files, "MAX_LINE_BYTES", 100)
    assert sorted(row[3] for row in load(head + rest)) == ["0", *cities]


def test_crlf_reader_skips_lines_over_max_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_LINE_BYTES", 100)
    (tmp_path / "long.csv").write_bytes(b"first\r\n" + b"a,1\n" * 99 + b"\r\nlast")
    assert collect_rows(
        csv_files._read_crlf_text(spark, str(tmp_path / "long.csv"))
    ) == [("first",), ("last",)]


def test_large_file_without_line_endings_is_rejected_with_short_message(load):
    with pytest.raises(RejectedFileError, match="header") as exc_info:
        load("x" * 2_000_000)
    assert len(str(exc_info.value)) < 300


def test_loads_file_with_spaces_and_percent_signs_in_name(warehouse, tmp_path):
    (tmp_path / "day 1 + 50%20.csv").write_text("customer_id\nc1\n")
    assert load_file(warehouse, CUSTOMERS, str(tmp_path / "day 1 + 50%20.csv")) == 1


@pytest.mark.parametrize(
    ("header", "records"),
    [
        ("customer_id,customer_city", ['c1,"open', 'close"']),
        ("customer_id,customer_city", ["c1,x\r\nc2,y"]),
        ("\N{BYTE ORDER MARK}customer_id", ["c1"]),
        ("customer_id\r\nc1", []),
    ],
)
def test_invalid_archived_file_remains_invalid_when_restored(
    spark, tmp_path, header, records
):
    folder = write_archive_tables(tmp_path, header, records)
    assert not quality.validate_files(spark, folder).first().sound
    assert plans.load_raw_deliveries(spark, folder).first().outcome == "failed"


def test_large_archived_file_is_restored_as_part_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "RECORDS_PER_PART", 10)
    tables = SourceTables(
        spark,
        write_archive_tables(tmp_path, "customer_id", [f"c{i}" for i in range(35)]),
    )
    target = Location(spark, str(tmp_path / "files"))
    (delivery,) = archive.restore_deliveries(
        tables.csv_files, tables.csv_records, target
    )
    file = Location(spark, delivery.folder) / delivery.file_names["customers"]
    assert len(file.names()) == 4
    assert load_file(warehouse, CUSTOMERS, file.path) == 35


def test_restore_uses_latest_file_for_same_day_redelivery(spark, tmp_path):
    files = [
        (1, DAY, "customers", "customer_id"),
        (2, DAY, "customers", "customer_id,customer_city"),
    ]
    folder = write_tables(
        tmp_path, csv_files=files, csv_records=[(1, 1, "early"), (2, 2, "late,x")]
    )
    assert collect_rows(plans.load_raw_customers(spark, folder)) == [
        ("late", None, None, "x", None)
    ]


def test_every_record_is_accepted_or_quarantined(spark, layer, data_root):
    tables = SourceTables(spark, str(data_root / "sf0.001"))
    file_audits.split_off_bad_records(tables.csv_files, tables.csv_records, layer)
    validation_df = file_audits.summarize_file_validation(
        tables.csv_files, tables.csv_records
    ).where("header_good AND records > 0")
    counts_by_file = Counter()
    for name in ("customers", "orders", "payments", "quarantine"):
        counts_by_file.update(
            file_id for (file_id,) in collect_rows(layer.read(name).select("file_id"))
        )
    assert counts_by_file == dict(
        collect_rows(validation_df.select("file_id", "records"))
    )
    assert layer.read("payments").drop("file_id").schema == PAYMENTS.schema
