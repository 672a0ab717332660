from __future__ import annotations

import os
import random

import pytest

from hemline import settings
from hemline.sources.tables import Tables
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a time zone far from UTC to expose time zone bugs. Implicit cross joins raise an error."""
    options = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = settings.build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    configure(
        {
            settings.BROADCAST_BYTES.key: 0,
            settings.HOT_KEY_ROWS.key: 20,
            settings.DENSE_CONTEXTS.key: 1,
            settings.TILE_VECTORS.key: 12,
            settings.INDEX_BYTES.key: 0,
            settings.WHOLE_FILE_BYTES.key: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def rows():
    return made_up.build()


@pytest.fixture(scope="session")
def odd_dir(rows, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), rows)


@pytest.fixture(scope="session")
def shuffled_dir(rows, tmp_path_factory):
    """Write the rows of ``odd_dir`` in shuffled order, splitting each table across three files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for table, table_rows in rows.items():
        shuffled = random.Random(1).sample(table_rows, len(table_rows))
        (data_dir / f"{table}.parquet").mkdir()
        for part in range(3):
            made_up.write_file(
                data_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                shuffled[part::3],
            )
    return str(data_dir)


@pytest.fixture
def dir_with(rows, tmp_path):
    """Return a factory that writes a copy of ``odd_dir`` with table overrides. Pass None to omit a table."""

    def write(**overrides) -> str:
        rows_by_table = {
            table: table_rows
            for table, table_rows in {**rows, **overrides}.items()
            if table_rows is not None
        }
        return made_up.write_tables(tmp_path / "input", rows_by_table)

    return write


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_dir("sf0.01")
