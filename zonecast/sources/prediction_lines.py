"""The prediction log as the scoring service writes it: one JSON object on each line.

Jobs that score requests append to the log and monitoring reads it. The session setting
``spark.zonecast.predictionLog`` names the folder that they share; see :func:`shared_log`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.tables import PREDICTION_LOG

LOG_SETTING = "spark.zonecast.predictionLog"
#: ``logged_at`` carries its offset from UTC; ``target_datetime`` is wall-clock time and has none.
LINE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def append_prediction_lines(predictions: DataFrame, path: str) -> None:
    """Add predictions to the log in new files; lines written earlier stay as they are."""
    predictions.select(*PREDICTION_LOG.fieldNames()).write.mode("append").options(**LINE_OPTIONS).json(path)


def read_prediction_lines(spark: SparkSession, path: str) -> DataFrame:
    """The log's rows. A missing log is empty and blank lines are skipped.

    A line that holds anything but one JSON object fails the read: text behind the object,
    a second object, or a value of the wrong type.
    """
    try:
        lines = spark.read.text(path).where(F.trim("value") != "")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PREDICTION_LOG)
    # Spark's JSON reader stops behind the first object. Inside a list that goes on, text behind it is an error.
    inside = F.concat(F.lit('{"rows":['), "value", F.lit('],"whole":true}'))
    kind = f"rows array<struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in PREDICTION_LOG)}>>, whole boolean"
    parsed = lines.select("value", F.from_json(inside, kind, {"mode": "FAILFAST", **LINE_OPTIONS}).alias("line"))
    single = F.coalesce(F.col("line.whole") & (F.size("line.rows") == 1) & F.get("line.rows", F.lit(0)).isNotNull(), F.lit(False))
    error = F.raise_error(F.concat(F.lit("MALFORMED_RECORD: not one object on the line: "), F.substring("value", 1, 200)))
    rows = parsed.where(F.when(single, F.lit(True)).otherwise(error.cast("boolean")))
    return rows.select(F.get("line.rows", F.lit(0)).alias("row")).select("row.*")


def shared_log(spark: SparkSession) -> str | None:
    """The folder of the log that scoring appends to and monitoring reads, or None if the session names none."""
    return spark.conf.get(LOG_SETTING, None) or None
