"""Landed documents taken in as a stream: all tables of the store reflect the same documents, whatever stops it."""

from collections import Counter

import pytest

from flightlake import catalog
from flightlake.schemas import BRONZE_COLUMNS
from flightlake.sources.tables import read_payloads
from flightlake.streaming import landing
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return f"{data_dir()}/{request.param}"


def newest_by_hand(vectors):
    """The latest position of each address, by comparing all its vectors."""
    best = {}
    for row in vectors:
        v = row[: len(landing.LIVE_COLUMNS)]
        if None in (v[0], v[3], v[5], v[6]):
            continue
        rank = (-v[3], v[4] is None, -(v[4] or 0), *((x is None, x) for x in v))
        if v[0] not in best or rank < best[v[0]][0]:
            best[v[0]] = rank, v
    return Counter(v for _, v in best.values())


def test_an_empty_store_has_no_rows(spark, tmp_path):
    for table in (landing.landed_bronze, landing.landed_quarantine, landing.live_positions):
        assert table(spark, str(tmp_path)).count() == 0


def test_batch_and_stream_give_the_same_bronze(spark, root):
    batch, stream = catalog.ingest_snapshots(spark, root), catalog.stream_ingest_snapshots(spark, root)
    assert batch.columns == stream.columns == list(BRONZE_COLUMNS)
    assert Counter(rows_of_spark(batch)) == Counter(rows_of_spark(stream))
