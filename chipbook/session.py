"""A SparkSession configured the way these jobs expect."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = None, app: str = "chipbook", **extra) -> SparkSession:
    """Get or create a session with the settings above plus `extra` (dots as '__')."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    for k, v in extra.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()
