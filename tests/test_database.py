"""Tests for publishing to a relational database, using in-memory Derby in the Spark process."""

from uuid import uuid4

import pytest

from pricetide.layouts import Medlineklg
from pricetide.plans import feeds
from pricetide.schemas import TABLE_KEYS, OFFER_SCHEMA
from pricetide.settings import SiteSettings
from pricetide.sources.tables import Tables
from pricetide.stores.database import Database
from tests.support.loading import LoadResult, InputDataset
from tests.support.tables import assert_same_rows, read_rows, rows


@pytest.fixture
def database(spark, messy_dir) -> Database:
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.java.lang.System.setProperty(*disable_log_property)
    database = Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")
    database.create_run_log()
    tables = Tables.open(spark, messy_dir)
    for name in (*TABLE_KEYS, "feed_formats"):
        database.create(name, getattr(tables, name))
    return database


def test_load_feed_writes_learned_links_to_database(spark, messy_dir, given, database):
    inbox = given(
        **{name: read_rows(messy_dir, name) for name in ("inbox_files", "sheet_cells")}
    )
    expected = LoadResult(InputDataset(messy_dir), ["medlineklg"])

    offers_df = feeds.load_feed(
        spark, inbox, Medlineklg, settings=SiteSettings(database_url=database.url)
    )

    assert_same_rows(offers_df.select("file_id", *OFFER_SCHEMA), expected.offers)
    assert expected.platform_lessons < set(
        rows(database.read("platform_links").drop("lastupd"))
    )
