from __future__ import annotations

import pytest

from deedlake.session import build_session
from deedlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimising JIT compiler (C2).
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def mergeable_lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), mergeable=True)
