import os

import pytest
from hypothesis import HealthCheck, settings

from tonemill.session import BROADCAST_LIMIT_SETTING, build_session, session_settings

# Each Hypothesis example covers a batch of rows and triggers a Spark job, so keep the example count low.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tonemill-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def beyond_broadcast(spark):
    """Lower the broadcast row limit and disable automatic broadcast joins to force the large-data code paths."""
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "150", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "joined"])
def either_size(request) -> str:
    if request.param == "joined":
        request.getfixturevalue("beyond_broadcast")
    return request.param
