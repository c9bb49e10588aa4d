"""SparkSession factories for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from tickloom.session import build_session


def create_local_session(fallback_checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(fallback_checkpoint_dir))
    return session


def create_shuffle_session(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast or partition coalescing, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
