import datetime as dt
import os
import tempfile

import pytest

from chipbook.schemas import LANDED_PAGES, PRODUCTS
from chipbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", spark__sql__shuffle__partitions="8",
                      spark__ui__showConsoleProgress="false")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chipbook-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def ts(text):
    """A UTC instant from 'yyyy-mm-dd hh:mm:ss'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def landed_df(spark, pages):
    """Landed rows from (page_id, source, fetched_at text, body text or bytes[, landed_at])."""
    rows = []
    for p in pages:
        pid, source, fetched, body = p[:4]
        landed = p[4] if len(p) > 4 else fetched
        raw = body if isinstance(body, bytes) else body.encode("utf-8")
        rows.append((pid, source, None, ts(fetched), ts(landed), None, bytearray(raw)))
    return spark.createDataFrame(rows, LANDED_PAGES)


def products_df(spark):
    return spark.createDataFrame([("小型臺指期貨", "mtx"), ("微型臺指期貨", "imtx"),
                                  ("臺指選擇權", "txo")], PRODUCTS)
