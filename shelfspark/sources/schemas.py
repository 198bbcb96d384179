"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.numbers import parse_flag
from shelfspark.operators.columns import (
    coerce,
    find_column,
    normalize_names,
    existing_columns,
    require_columns,
)

NEIGHBORHOOD = ("income", "educ", "hsizeavg", "age9", "age60", "ethnic", "nocar")
DEMOGRAPHIC_MEASURES = (*NEIGHBORHOOD, "poverty", "zone")


@dataclass(frozen=True)
class TableSchema:
    """A table's declared columns and data types.

    Attributes:
        required: columns that must be present; all others are optional.
        other_names: maps a column to a regex that matches its aliases.
        fallbacks: maps a string column to the column used where it is null or empty.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    other_names: Mapping[str, str] = field(default_factory=dict)
    fallbacks: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Normalize column names, select the declared columns that exist and cast them to their declared types."""
        df = normalize_names(df)
        for name, pattern in self.other_names.items():
            source_column = find_column(df.columns, [name], pattern)
            if source_column not in (name, None):
                df = df.withColumnRenamed(source_column, name)
        require_columns(df, self.required, self.name)
        for name, fallback in self.fallbacks.items():
            if fallback in df.columns:
                df = df.withColumn(
                    name, F.coalesce(F.nullif(name, F.lit("")), fallback)
                )
        declared_dtypes = [
            (name, self.columns[name]) for name in existing_columns(df, self.columns)
        ]
        actual_dtypes = df.dtypes
        if actual_dtypes == declared_dtypes:
            return df

        def cast_column(name: str, dtype: str) -> Column:
            is_string_flag = name in _FLAGS and (name, "string") in actual_dtypes
            return (
                parse_flag(F.col(name)) if is_string_flag else coerce(df, name, dtype)
            ).alias(name)

        return df.select(
            [
                name if (name, dtype) in actual_dtypes else cast_column(name, dtype)
                for name, dtype in declared_dtypes
            ]
        )


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


SALES_LINE_COLUMNS = {
    "upc": "string",
    **_columns_of_type("bigint", "store", "week"),
    **_columns_of_type("double", "move", "price", "qty", "profit"),
    "sale": "string",
    "ok": "int",
}

PRODUCT_COLUMNS = {
    **_columns_of_type("string", "brand", "size_carton_pack"),
    **_columns_of_type(
        "int",
        *tobacco.STYLE_FLAGS,
        *tobacco.GENERIC_FLAGS,
        "cigarettes",
        *tobacco.OTHER_TOBACCO,
    ),
    **_columns_of_type("double", *tobacco.YIELDS),
    **_columns_of_type("string", "size", "pack"),
    **_columns_of_type("int", "menthol", "special", "single", "pack_kw"),
    "implied_discount": "double",
}
_FLAGS = {name for name, dtype in PRODUCT_COLUMNS.items() if dtype == "int"}
_PRODUCT_ALIAS_PATTERNS = {
    "value_line": "^value$",
    "loose_tobacco": "^loose tobacco$",
    "implied_discount": "^implied discount$",
}

CUSTOMER_COUNT_PATTERN = "^(?=cust).*coun"

# Candidate date columns for sales lines, in order of preference.
DATE_COLUMNS = ("date", "week_end", "weekend", "week_end_date", "start_date")

MOVEMENT = TableSchema(
    "movement",
    {"line_no": "bigint", **SALES_LINE_COLUMNS, "loaded_at": "timestamp"},
    required=("line_no", "upc", "store", "week", "move", "price"),
)
UPC_CATALOG = TableSchema(
    "upc_catalog",
    {
        "line_no": "bigint",
        **_columns_of_type(
            "string",
            "upc",
            "com_code",
            "nitem",
            "descrip",
            "size_carton_pack",
            "case_size",
        ),
    },
    required=("line_no", "upc", "descrip"),
    other_names={
        "upc": r"\bupc",
        "descrip": "^descr$",
        "size_carton_pack": "^size$",
        "case_size": "^case$",
    },
    fallbacks={"descrip": "descr"},
)
UPC_CURATED = TableSchema(
    "upc_curated",
    {"line_no": "bigint", "upc": "string", **PRODUCT_COLUMNS},
    required=("line_no", "upc"),
    other_names=_PRODUCT_ALIAS_PATTERNS,
)
LAB_REPORT = TableSchema(
    "lab_report",
    {
        "line_no": "bigint",
        **_columns_of_type(
            "string",
            "brand_name",
            "description",
            "size_class",
            "hp",
            "sp",
            *tobacco.MEASURES,
        ),
    },
    required=("brand_name", "size_class", "hp", "sp", *tobacco.MEASURES),
    other_names={"brand_name": "^brand name$", "size_class": "^size$"},
)
WORD_BOXES = TableSchema(
    "word_boxes",
    {
        "doc_id": "string",
        **_columns_of_type("int", "page", "word_no"),
        "text": "string",
        **_columns_of_type("double", "x0", "x1", "top", "bottom"),
    },
    required=("doc_id", "page", "word_no", "text", "x0", "x1", "top", "bottom"),
)
STORE_TRAFFIC = TableSchema(
    "store_traffic",
    {**_columns_of_type("bigint", "line_no", "store", "week"), "custcount": "double"},
    required=("line_no", "store", "week"),
    other_names={"custcount": CUSTOMER_COUNT_PATTERN},
)
STORE_DEMOGRAPHICS = TableSchema(
    "store_demographics",
    {
        **_columns_of_type("bigint", "line_no", "store"),
        **_columns_of_type("double", *DEMOGRAPHIC_MEASURES),
    },
    required=("line_no", "store"),
)
WEEK_CALENDAR = TableSchema(
    "week_calendar",
    {"week": "bigint", "week_end": "string"},
    required=("week", "week_end"),
)
INBOX_FILES = TableSchema(
    "inbox_files",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "feed", "file_name"),
        "received_at": "timestamp",
        "payload": "binary",
    },
    required=("file_id", "feed", "received_at", "payload"),
)
SALES_FACT = TableSchema(
    "sales_fact",
    {
        "line_no": "bigint",
        **SALES_LINE_COLUMNS,
        "quantity": "double",
        **PRODUCT_COLUMNS,
        **_columns_of_type("double", "custcount", *DEMOGRAPHIC_MEASURES),
        **_columns_of_type("string", *DATE_COLUMNS),
    },
    required=("line_no", "upc", "store", "week", "move", "price", "qty"),
    other_names=_PRODUCT_ALIAS_PATTERNS,
)

# Source tables of the sales fact, in the argument order that jobs expect.
FACT_INPUTS = (MOVEMENT, UPC_CURATED, STORE_TRAFFIC, STORE_DEMOGRAPHICS)
