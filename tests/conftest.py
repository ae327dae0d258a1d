import os
import tempfile

import duckdb
import pytest

from sitelens.session import build_session

TABLES = ("pagecounts", "posts", "ratings", "movies", "elicited_ratings", "people", "likes", "articles")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="sitelens-test-")
    extra["spark.sql.warehouse.dir"] = os.path.join(scratch, "warehouse")
    session = build_session("local[4]", app_name="sitelens-tests", shuffle_partitions=8, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def normalise(value):
    import datetime
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df_rows) -> list:
    out = [tuple(normalise(v) for v in r) for r in df_rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
