"""Schemas and keys for all input and output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"

OFFER_SCHEMA = {
    "code": "string",
    "price": MONEY,
    "id1": "string",
    "id2": "string",
    "mask": "string",
    "extcode": "string",
    "dateprice": "date",
    "lvl": "int",
    "product_id": "string",
    "producer_id": "string",
    "qnt": "int",
}

# A record's location in its source file. For text and DBF, `row_no` is the line or record number.
ORIGIN_SCHEMA = {
    "file_id": "bigint",
    "layout": "string",
    "sheet": "string",
    "row_no": "int",
    "col_no": "int",
}

STAGED_OFFER_SCHEMA = ORIGIN_SCHEMA | OFFER_SCHEMA

REJECT_SCHEMA = {
    "file_id": "bigint",
    "layout": "string",
    "sheet": "string",
    "row_no": "int",
    "reason": "string",
    "raw_text": "string",
    "error": "string",
}

LOAD_ERROR_SCHEMA = {
    name: (REJECT_SCHEMA | {"file_name": "string"})[name]
    for name in (
        "file_id",
        "sheet",
        "row_no",
        "file_name",
        "reason",
        "raw_text",
        "error",
    )
}

FILE_COUNT_SCHEMA = {
    "file_id": "bigint",
    "status": "string",
    "layout": "string",
    "offers": "bigint",
}

# `file_id` is unique within `source`, the table that the file was loaded from.
PROCESSED_FILE_SCHEMA = {"source": "string"} | FILE_COUNT_SCHEMA

UNREADABLE_WORKBOOK_SCHEMA = {"file_id": "bigint", "problem": "string"}

ARCHIVED_FILE_SCHEMA = {
    "source": "string",
    "file_id": "bigint",
    "run_at": "timestamp",
    "archive_path": "string",
    "content": "binary",
    "day": "date",
}

TABLE_SCHEMAS = {
    "inbox_files": {
        "file_id": "bigint",
        "site": "string",
        "folder": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "content": "binary",
    },
    "sheet_cells": {
        "file_id": "bigint",
        "sheet": "string",
        "row_no": "int",
        "col_no": "int",
        "kind": "string",
        "cell_text": "string",
        "cell_number": "double",
        "datemode": "int",
    },
    "offers": {"run_at": "timestamp"} | OFFER_SCHEMA,
    "products": {
        "id": "bigint",
        "code": "string",
        "prod_class": "int",
        "prod_type": "int",
        "pid": "bigint",
    },
    "product_costs": {"id": "bigint", "svss": MONEY},
    "competitors": {"idrival": "bigint", "namerival": "string"},
    "feed_formats": {
        "mask": "string",
        "layout": "string",
        "id1": "string",
        "id2": "string",
        "kodpost": "bigint",
    },
    "price_lists": {
        "kodpost": "bigint",
        "idrival": "bigint",
        "idrivalfilial": "bigint",
        "lastupd": "date",
    },
    "competitor_links": {
        "id": "bigint",
        "extcode": "string",
        "idrival": "bigint",
        "lastupd": "timestamp",
    },
    "platform_links": {
        "id": "bigint",
        "platform": "string",
        "ext_prodid": "string",
        "ext_mfid": "string",
        "lastupd": "timestamp",
    },
    "stored_prices": {
        "dateprice": "date",
        "kodpost": "bigint",
        "product_id": "bigint",
        "price": MONEY,
    },
    "stored_stocks": {
        "datestock": "date",
        "idrival": "bigint",
        "idrivalfilial": "bigint",
        "af_prodid": "string",
        "af_mfid": "string",
        "stock": "int",
    },
    "layout_fields": {
        "field_id": "bigint",
        "mask": "string",
        "field": "string",
        "row_no": "int",
        "col_no": "int",
        "banner": "boolean",
        "holds": "string",
        "marker": "string",
    },
}
TABLE_SCHEMAS |= {
    "later_files": TABLE_SCHEMAS["inbox_files"],
    "later_cells": TABLE_SCHEMAS["sheet_cells"],
}

SELLER_KEY = ["mask", "id1", "id2"]
PRICE_KEY = ["dateprice", "kodpost", "product_id"]
STOCK_KEY = ["datestock", "idrival", "idrivalfilial", "af_prodid", "af_mfid"]
COMPETITOR_LINK_KEY = ["id", "extcode", "idrival"]
PLATFORM_LINK_KEY = ["id", "platform", "ext_prodid", "ext_mfid"]

# Stock reported by each run per stock key. `submitted` flags the most recently published keys.
STOCK_LEDGER_SCHEMA = {
    name: TABLE_SCHEMAS["stored_stocks"][name] for name in STOCK_KEY
} | {
    "run_at": "timestamp",
    "units": "bigint",
    "reports": "bigint",
    "blended_at": "timestamp",
    "opening": "array<int>",
    "submitted": "boolean",
}

# Narrow columns that vary among a key's offers or listings, used to salt skewed keys.
OFFER_SALT_COLUMNS = ["file_id", "row_no", "dateprice", "kodpost", "price"]

TABLE_KEYS = {
    "products": ["id"],
    "product_costs": ["id"],
    "competitors": ["idrival"],
    "price_lists": ["kodpost"],
    "competitor_links": COMPETITOR_LINK_KEY,
    "platform_links": PLATFORM_LINK_KEY,
    "stored_prices": PRICE_KEY,
    "stored_stocks": STOCK_KEY,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a Spark DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in existing_cols else 'null'} as {sql_type}) as {name}"
            for name, sql_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0), schema).limit(0)
