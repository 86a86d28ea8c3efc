"""SparkSession factory with default configuration tuned for the jobs."""

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "fourfold",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. These settings do not affect job results.

    Training loops plan the same queries many times, so the codegen cache is enlarged and call site
    capture is disabled. Streaming state is stored in RocksDB because the word counts never expire.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
