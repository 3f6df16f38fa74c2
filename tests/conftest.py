import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgerwise.session import get_session

    session = get_session(master="local[*]", app_name="ledgerwise-tests", shuffle_partitions=8,
                          extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def stream_dir(data_root, tmp_path_factory):
    """The whole odd-row tables (nulls, repeated rows and keys included) and the smallest books
    for the stream jobs, with thirteen weekly batches sent as one so that a replay is short.
    Repeated transactions of one batch stay copies of each other: they repeat the first."""
    import duckdb

    out = tmp_path_factory.mktemp("stream-data")
    odd = os.path.join(data_root, "odd")
    tiny = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    first = ", ".join(f'first_value("{c}") OVER copies AS "{c}"' for c in ("account_id", "ts", "date", "desc", "amount"))
    queries = {
        "bank_tx": f"SELECT * REPLACE (batch_no // 13 AS batch_no, {first}) FROM '{odd}/bank_tx.parquet' "
                   "WINDOW copies AS (PARTITION BY tx_id, batch_no // 13 ORDER BY batch_no, arrived_at)",
        "tx_feed_lines": f"SELECT * REPLACE (batch_no // 13 AS batch_no) FROM '{odd}/tx_feed_lines.parquet'",
        "corpus_lines": f"SELECT * FROM '{tiny}/corpus_lines.parquet'",
        "glossary_lines": f"SELECT * FROM '{tiny}/glossary_lines.parquet'",
    }
    for name, sql in queries.items():
        con.execute(f"COPY ({sql}) TO '{out}/{name}.parquet' (FORMAT PARQUET)")
    return str(out)
