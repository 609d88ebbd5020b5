import pytest
from pyspark.sql import SparkSession

from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from tests.support import settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Amsterdam")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["ordinary keys", "hot keys"])
def any_skew(request):
    """Run a test with the default hot-key threshold, and again with a threshold of three rows."""
    with settings(
        {HOT_KEY_THRESHOLD_CONFIG_KEY: 3} if request.param == "hot keys" else {}
    ):
        yield


@pytest.fixture(params=["ansi", "lenient"])
def any_mode(request):
    with settings({"spark.sql.ansi.enabled": request.param == "ansi"}):
        yield
