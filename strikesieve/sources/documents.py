"""Read directories of small text files, with one subdirectory per run, as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join


def _read_documents(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read one row per file. `file_id` and `run_id` follow file and directory path order, and may have gaps."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    text_df = reader.text(folder, wholetext=True)
    contents_df = text_df.selectExpr(
        "regexp_replace(_metadata.file_path, '^file:/+', 'file:///') AS path",
        "value AS content",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * unix_seconds(_metadata.file_modification_time) AS modified",
    )
    sorted_paths_df = (
        _list_input_files(text_df)
        .orderBy("path")
        .withColumn("file_id", F.monotonically_increasing_id() + 1)
    )
    listing_df = materialize(
        sorted_paths_df.withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))
    )
    files_df = skew_aware_join(
        listing_df,
        listing_df.groupBy("folder").agg(F.min("file_id").alias("run_id")),
        ["folder"],
    )
    file_metadata_df = files_df.selectExpr(
        "*",
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
    )
    return file_metadata_df.join(contents_df, "path", "left").fillna("", "content")


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return Spark's file listing for a scan as a DataFrame. Unlike the scan itself, it includes zero-byte files."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def read_csv_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every `*.csv` file under `folder` into the `run_files` schema, plus a `path` column."""
    return _read_documents(spark, folder, "csv").select(
        "file_id", "run_id", "file_name", "content", "path"
    )


def read_html_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the saved pages under `folder`, named `<table id>.html`, into the `report_pages` schema."""
    return _read_documents(spark, folder, "html").selectExpr(
        "file_id AS page_id",
        "run_id",
        "substring_index(file_name, '.', 1) AS report",
        "path AS url",
        "modified AS captured_at",
        "content AS html",
    )
