from __future__ import annotations

import pytest

from hemline import settings
from hemline.llm import exchange
from hemline.scaling.frames import create_local_df
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.make_edge_case_documents()


@pytest.fixture(scope="session")
def docs_of(spark):
    return lambda rows: create_local_df(spark, rows, corpus.DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(docs_of, odd_rows):
    return corpus.with_conflicting_columns(docs_of(odd_rows))


@pytest.fixture(params=["small", "huge"])
def any_size(request, configure):
    """Run with the default thresholds, then with low ones that disable broadcasts and force a two-stage shuffle."""
    if request.param == "huge":
        configure(
            {
                settings.BROADCAST_BYTES.key: 0,
                settings.HOT_KEY_ROWS.key: 3,
                exchange.CHUNK_BYTES.key: 25_000,
                exchange.FAN_OUT.key: 4,
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            }
        )
