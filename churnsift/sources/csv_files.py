"""CSV I/O for external tools, configured so that strings round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one CSV file per partition and read the rows back.

    File names sort in partition order for up to 100,000 files, the limit of Spark's zero-padding.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with headers. Empty fields are null, ``""`` stays empty and malformed rows fail."""
    # Spark reads strings equal to nullValue as null, and its default is the empty string.
    null_sentinel = uuid.uuid4().hex
    strict = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict, nullValue=null_sentinel)
        .csv(path)
    )
