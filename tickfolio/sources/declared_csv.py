"""Schema-enforced reader for CSV files such as the feeds. A file that does not match is rejected in full."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickfolio.schemas import STRING_TYPE, columns
from tickfolio.sources import filesystem
from tickfolio.sources.unreadable import error_of, read_past_unreadable, uri_as_scanned
from tickfolio.workspace import materialize

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_csv_with_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    options: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows of the valid files, and the ``uri`` and ``error`` of the rejected files.

    A file is valid if its header matches the schema and every record has one castable value per column.
    """
    string_schema = columns(**dict.fromkeys(schema.names, STRING_TYPE)).add(
        StructField(_CORRUPT_RECORD_COLUMN, STRING_TYPE)
    )
    reader = spark.read.schema(string_schema).options(**options).option("header", False)
    raw_df = reader.csv(
        [filesystem.literal_path(path) for path in paths],
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    records_df, read_errors = read_past_unreadable(
        raw_df, lambda readable_df: _parse_records(readable_df, schema)
    )

    schema_error = F.when(
        ~F.min_by("is_header", "place"), "the header is not the declared one"
    ).when(
        F.bool_or(F.col("is_misfit") & ~F.col("is_header")),
        "a record does not fit the declared columns",
    )
    read_errors_df = filesystem.list_input_files(raw_df).select(
        uri_as_scanned(F.col("uri")), error_of("uri", read_errors)
    )
    failures_df = materialize(
        records_df.groupBy("uri")
        .agg(schema_error.alias("error"))
        .union(read_errors_df)
        .dropna()
    )
    return (
        records_df.filter(~F.col("is_header"))
        .join(failures_df, "uri", "left_anti")
        .select("record.*"),
        failures_df,
    )


def _parse_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    cast_failures = (
        F.col(name).isNotNull() & value.isNull()
        for name, value in typed_columns.items()
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        (F.array(*schema.names) == F.lit(schema.names)).alias("is_header"),
        F.array_contains(
            F.array(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), *cast_failures), True
        ).alias("is_misfit"),
        F.struct(*(value.alias(name) for name, value in typed_columns.items())).alias(
            "record"
        ),
    )
