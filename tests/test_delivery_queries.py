"""Test the inbox ingestion queries against a Python reference that parses files sequentially."""

import csv
import io
import re
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import assert_frames_equal, parametrize_queries

LINE_COLUMNS = ["upc", "store", "week", "move", "price", "qty", "profit", "sale", "ok"]
MEASURES = [
    "income",
    "educ",
    "hsizeavg",
    "age9",
    "age60",
    "ethnic",
    "nocar",
    "poverty",
    "zone",
]


@pytest.fixture(scope="module")
def inbox(sql) -> pd.DataFrame:
    return sql["inbox_files"].sort_values(["received_at", "file_id"])


def split(payload: bytes, encoding: str = "utf-8") -> tuple[list[str], list[list[str]]]:
    records = [
        record
        for record in csv.reader(
            io.StringIO(payload.decode(encoding, "replace"), newline="")
        )
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def normalize_upc(upc: str) -> str:
    return re.search("[0-9]+", upc).group().zfill(11)


def get_movement_status(payload: bytes) -> str:
    columns = [name.strip().lower() for name in split(payload)[0]]
    if len(set(columns)) < len(columns):
        return "repeated_column"
    return (
        "accepted"
        if {"upc", "store", "week", "move", "price"} <= set(columns)
        else "missing_column"
    )


def read_movement_records(inbox: pd.DataFrame) -> pd.DataFrame:
    def parse_field(name: str, text: str):
        if name in ("upc", "sale"):
            return None if text in ("", "NA") else text
        number = (
            float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else np.nan
        )
        return np.nan if name in ("store", "week", "ok") and number % 1 else number

    result = []
    for file in inbox[inbox.feed == "movement"].itertuples():
        header, records = split(file.payload)
        columns = [name.strip().lower() for name in header]
        for record_no, record in enumerate(
            records if get_movement_status(file.payload) == "accepted" else [], 1
        ):
            fields = {
                name: "1" for name in ("ok", "qty") if name not in columns
            } | dict(zip(columns, record))
            if len(record) <= len(columns):
                result.append(
                    (
                        file.file_id,
                        record_no,
                        *(
                            parse_field(name, fields.get(name, "").strip())
                            for name in LINE_COLUMNS
                        ),
                    )
                )
    return pd.DataFrame(result, columns=["file_id", "record_no", *LINE_COLUMNS])


def read_catalog_records(inbox: pd.DataFrame, encoding: str) -> pd.DataFrame:
    result = []
    for file in inbox[inbox.feed == "catalog"].itertuples():
        header, records = split(file.payload, encoding)
        upc_columns = [
            name
            for name in ("UPC", "UPC12", "UPC_CODE", "UPCNUM", "UPC CODE", "UPCNUMBER")
            if name in header
        ]
        upc_columns += [name for name in header if re.search(r"(?i)\bupc\b", name)] + [
            None
        ]
        for record_no, record in enumerate(records, 1):
            source_columns = (
                upc_columns[0],
                "COM_CODE",
                "NITEM",
                "DESCRIP",
                "DESCR",
                "SIZE",
                "CASE",
            )
            upc, commodity, item, descrip, descr, size, case = (
                dict(zip(header, record)).get(name, "") for name in source_columns
            )
            result.append(
                (
                    file.file_id,
                    record_no,
                    upc.strip(),
                    commodity,
                    item,
                    (descrip or descr).strip(),
                    size,
                    case,
                )
            )
    return pd.DataFrame(
        result,
        columns=[
            "file_id",
            "record_no",
            "upc",
            "com_code",
            "nitem",
            "descrip",
            "size_carton_pack",
            "case_size",
        ],
    )


def parse_stata_file(
    payload: bytes, required_columns: set[str]
) -> tuple[str, pd.DataFrame | None]:
    try:
        df = pd.read_stata(io.BytesIO(payload)).rename(columns=str.lower)
    except (ValueError, struct.error):
        return "unreadable", None
    return (
        ("accepted", df.select_dtypes("number").astype(float))
        if required_columns <= set(df)
        else ("missing_column", None)
    )


def read_stata_records(
    inbox: pd.DataFrame, feed: str, required_columns: set[str]
) -> pd.DataFrame:
    frames = []
    for file in inbox[inbox.feed == feed].itertuples():
        if (df := parse_stata_file(file.payload, required_columns)[1]) is not None:
            counts = [
                df[name] for name in df if name.startswith("cust") and "coun" in name
            ] + [np.nan]
            frames.append(
                df.assign(
                    file_id=file.file_id,
                    record_no=range(1, len(df) + 1),
                    custcount=counts[0],
                )
            )
    result = pd.concat(frames).replace([np.inf, -np.inf], np.nan)
    return result.assign(
        **{key: result[key].where(result[key] % 1 == 0) for key in required_columns}
    )


@parametrize_queries("ingest_movement_csv")
def test_ingests_movement_csv(result, inbox):
    assert_frames_equal(result, read_movement_records(inbox))


@parametrize_queries("ingest_catalog_text")
def test_ingests_catalog_as_text(result, inbox):
    assert_frames_equal(result, read_catalog_records(inbox, "utf-8"))


@parametrize_queries("ingest_catalog_latin1")
def test_ingests_catalog_as_latin1(result, inbox):
    expected = read_catalog_records(inbox, "latin-1")
    assert_frames_equal(result, expected.mask(expected.isin(["", "NA"])))


@parametrize_queries("ingest_traffic_stata")
def test_ingests_traffic_stata(result, inbox):
    expected = read_stata_records(inbox, "traffic", {"store", "week"})
    assert_frames_equal(
        result, expected[["file_id", "record_no", "store", "week", "custcount"]]
    )


@parametrize_queries("ingest_demographics_stata")
def test_ingests_demographics_stata(result, inbox):
    expected = (
        read_stata_records(inbox, "demographics", {"store"})
        .dropna(subset="store")
        .drop_duplicates("store")
    )
    columns = ["store", "file_id", "record_no", *MEASURES]
    assert_frames_equal(result, expected.reindex(columns=columns))
