"""Tests for file sources and storage. All payloads, including the corrupt ones, are synthetic."""

import io
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from shelfspark.jobs import ingest
from shelfspark.session import run_concurrently
from shelfspark.sources import csv_files, schemas, storage
from shelfspark.sources.storage import create_small_dataframe
from shelfspark.sources.tables import Tables, read_table
from tests.helpers import make_inbox_df, rows


def make_stata_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(buffer, write_index=False, version=114)
    return buffer.getvalue()


def test_csv_round_trips_text_and_numbers_and_overwrites_previous_output(
    spark, tmp_path
):
    texts = [
        "007",
        ' a, "b" ',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "back\\slash\\",
        '\\"',
        "#é\t",
        '"',
        '""',
        " ",
        "",
        "NA",
        None,
    ]
    df = create_small_dataframe(
        spark,
        [(text, 2**62 + i, 0.1 + i / 3) for i, text in enumerate(texts)],
        "t string, n bigint, x double",
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path))
    expected = [
        (n, None if text in ("", "NA") else text, x) for text, n, x in df.collect()
    ]
    assert (
        rows(csv_files.read_csv(spark, str(tmp_path), df.schema), "n", "t", "x")
        == expected
    )


def test_csv_encodings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"name,size\r\nCaf\xe9,NA\r\n,1\r\n")
    assert rows(csv_files.read_csv(spark, str(tmp_path), encoding="ISO-8859-1")) == [
        (None, "1"),
        ("Café", None),
    ]
    assert rows(csv_files.read_csv_text(spark, str(tmp_path))) == [
        ("", "1"),
        ("Caf\N{REPLACEMENT CHARACTER}", "NA"),
    ]


def test_csv_rows_are_numbered_in_file_order_across_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    (tmp_path / "movement.csv").write_text(
        " UPC,Store,week,move,price\n"
        + "".join(f"007,1,{n},x,2\n" for n in range(1, 901))
    )
    movement_df = Tables(spark, str(tmp_path)).movement
    assert rows(movement_df) == [(n, "007", 1, n, None, 2.0) for n in range(1, 901)]


def test_raw_catalog_resolves_column_aliases(spark, tmp_path):
    (tmp_path / "upc_catalog.csv").write_text(
        "UPC_CODE,DESCRIP,DESCR,SIZE\n007,first,second,1 CT\n8,,second,\n"
    )
    assert rows(Tables(spark, str(tmp_path)).upc_catalog) == [
        (1, "007", "first", "1 CT"),
        (2, "8", "second", None),
    ]


def test_stata_read_enforces_schema_and_fails_on_corrupt_or_missing_file(
    spark, tmp_path
):
    path = tmp_path / "store_traffic.dta"
    path.write_bytes(
        make_stata_bytes(STORE=[2.0, 1.5], WEEK=[5, 6], CUSTCOUN=[10.0, np.nan])
    )
    expected = [(None, 6, None), (2, 5, 10.0)]
    assert (
        rows(
            Tables(spark, str(tmp_path))
            .store_traffic.orderBy("line_no")
            .drop("line_no")
        )
        == expected
    )
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(ValueError, match="unreadable"):
        read_table(spark, str(path), schemas.STORE_TRAFFIC)
    with pytest.raises(FileNotFoundError, match="movement"):
        Tables(spark, str(tmp_path)).read(schemas.MOVEMENT)


def test_load_movement_reads_directory_and_records_rejects(spark, tmp_path):
    files = [
        b'\n Week ,UPC,"store",note,move,price,qty\r\n3.0, 007 ,1,"a,\n""b""","1,250",2\r\n\r\n'
        b"1,2,3,4,5,6,7,8\n2.5,NA,1e2,,10F,inf,\n",
        b"",
        b"upc,store,week,move,price,Store\n1,1,1,1,1,1",
        b"upc,store,week,move\n1,1,1,1",
    ]
    (tmp_path / "in").mkdir()
    for i, payload in enumerate(files):
        (tmp_path / "in" / f"{i}.csv").write_bytes(payload)
    assert rows(ingest.load_movement(spark, f"{tmp_path}/in", str(tmp_path))) == [
        (1, 1, "007", 1, 3, None, 2.0, None, None, None, 1),
        (1, 3, None, 100, None, None, None, None, None, None, 1),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/movement_rejects"),
        "file_id",
        "record_no",
        "reason",
    ) == [
        (1, 2, "too_many_fields"),
        (2, None, "empty"),
        (3, None, "repeated_column"),
        (4, None, "missing_column"),
    ]


def test_byte_order_mark_is_ignored_in_header(spark, tmp_path):
    files = {
        1: "\ufeffupc,store,week,move,price\n7,1,1,1,1",
        2: '\ufeff"ok",upc,store,week,move,price\n0,8,1,1,1,1',
    }
    inbox_df = make_inbox_df(
        spark, "movement", {file_id: text.encode() for file_id, text in files.items()}
    )
    assert rows(ingest.load_movement(spark, inbox_df, str(tmp_path)), "upc", "ok") == [
        ("7", 1),
        ("8", 0),
    ]


def test_bare_carriage_return_is_preserved_in_field(spark):
    inbox_df = make_inbox_df(
        spark,
        "catalog",
        {1: b"UPC,DESCRIP\r\n1,ACME\rKING\r\n\r\n2," + b"x\r" * 20_000 + b"y\n"},
    )
    expected = [(1, "1", "ACME\rKING"), (2, "2", "x\r" * 20_000 + "y")]
    assert (
        rows(ingest.load_catalog_text(spark, inbox_df), "record_no", "upc", "descrip")
        == expected
    )


def test_catalog_load_tolerates_header_drift_and_replaces_invalid_bytes(spark, caplog):
    files = {
        1: b'Item upc,UPC12,DESCRIP,DESCR,SIZE\n1, 02 ,,"a ""b""\nc ", 1 CT,surplus\n3,4, ,fallback,NA\n5',
        2: b"MYUPC,the upc,DESCR\n1,2,Caf\xe9 \xe2\x82 \xed\xa0\x80",
        3: b'BARCODE,DESCRIP\n1,5" pipe',
    }
    inbox_df = make_inbox_df(spark, "catalog", files)
    catalog_df = ingest.load_catalog_text(spark, inbox_df)
    assert rows(
        catalog_df, "file_id", "record_no", "upc", "descrip", "size_carton_pack"
    ) == [
        (1, 1, "02", 'a "b"\nc', " 1 CT"),
        (1, 2, "4", "", "NA"),
        (1, 3, "", "", ""),
        (2, 1, "2", files[2].decode("utf-8", "replace").rpartition(",")[2], ""),
        (3, 1, "", '5" pipe', ""),
    ]
    assert "1 catalog files have no product code column, such as file 3" in caplog.text
    legacy_inbox_df = make_inbox_df(
        spark, "catalog", {1: b"UPC,DESCR,SIZE\n,Caf\xe9 \xc3\xa9,NA"}
    )
    expected = [(None, "Café Ã©", None)]
    assert (
        rows(
            ingest.load_catalog_encoded(spark, legacy_inbox_df),
            "upc",
            "descrip",
            "size_carton_pack",
        )
        == expected
    )


def test_demographics_are_deduplicated_to_first_record_per_store(spark, tmp_path):
    files = {
        2: make_stata_bytes(store=[1, 2], income=[9.0, 8.0]),
        1: make_stata_bytes(STORE=[1.5, 1.0, 1.0], EDUC=[0.1, np.nan, 0.3]),
        3: make_stata_bytes(town=["x"]),
    }
    stores_df = ingest.load_demographics(
        spark, make_inbox_df(spark, "demographics", files), str(tmp_path)
    )
    expected = [(1, 1, 2, None, None), (2, 2, 2, 8.0, None)]
    assert (
        rows(stores_df, "store", "file_id", "record_no", "income", "educ") == expected
    )
    expected = [(1, 1, "no_store"), (3, None, "missing_column")]
    assert rows(spark.read.parquet(f"{tmp_path}/demographics_rejects")) == expected


def session(master: str, configured_dir: str | None):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        storage.checkpoint_root(session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert "shelfspark-" in storage.checkpoint_root(session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(session("yarn", None))


def test_scratch_scope_deletes_only_its_own_directories(spark):
    existing_df = storage.stage(spark.range(3))
    with storage.scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, [lambda: storage.stage(spark.range(3)).inputFiles()[0]]
        )
        assert storage.find_paths(spark, scoped_path)
    assert not storage.find_paths(spark, scoped_path) and existing_df.count() == 3


def test_store_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            storage.store(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"
