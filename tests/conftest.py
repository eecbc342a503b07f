import os

import pytest

from taxiflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


def trips_df(spark, rows):
    """Raw trips from (id, pickup time, passengers, plat, plon, dlat, dlon, seconds) tuples."""
    from taxiflow.sources.schemas import TRIP_SCHEMA
    full = [(r[0], 1, r[1], None, r[2], r[4], r[3], r[6], r[5], "N", r[7]) for r in rows]
    return spark.createDataFrame(full, TRIP_SCHEMA)


def zones_df(spark, rows):
    return spark.createDataFrame([(z, n, None, la, lo) for z, n, la, lo in rows],
                                 "zone_id int, zone_name string, borough string, lat double, lon double")
