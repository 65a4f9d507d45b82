import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from refrainery.session import build_session
from refrainery.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        # Use a zone with a half-hour offset to verify that days and hours do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("refrainery tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a catalog large enough to evaluate estimates and trained models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small catalog with ``EDGE_CASE_ROWS`` appended and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in SCHEMAS:
        table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
