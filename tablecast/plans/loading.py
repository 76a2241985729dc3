"""CSV ingestion with schema inference."""

from pyspark.sql import DataFrame, SparkSession

from tablecast.sources.readers import read_csv
from tablecast.sources.store import publish


def run_csv_load(
    spark: SparkSession, path: str, output_dir: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with headers, infer the schema, trim column names, and publish and return the result as ``table``.

    Set ``multi_line`` if quoted fields contain line breaks; each file is then read by a single task.
    """
    df = read_csv(spark, path, infer_types=True, multi_line=multi_line)
    return publish(
        df.toDF(*(name.strip() for name in df.columns)), f"{output_dir}/table"
    )
