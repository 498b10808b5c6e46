import os

import duckdb
import pytest

from ledgerfold.session import local_session

TABLES = [
    "applicants", "bureau_loans", "bureau_months", "prior_applications", "balance_months", "instalments",
    "web_sessions", "cards", "card_transactions", "shop_orders", "order_lines", "products",
    "documents", "labels", "embeddings", "house_sales", "macro",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
