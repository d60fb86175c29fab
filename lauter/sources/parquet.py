"""Readers that load Parquet files as one table, handling schema drift between runs."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    md5,
    nullif,
    regexp_extract,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lauter.files import materialize, scratch_folder
from lauter.schema import Schema, as_struct, literal_table
from lauter.storage.layout import load_partition_dirs

_DATA_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_WRITE_JOB_ID_PATTERN = r"/part-[0-9]+-([0-9a-f-]{36})[^/]*$"


def read_parquet(
    spark: SparkSession, pattern: str, schema: Schema | None = None
) -> DataFrame:
    """Read all files matching a path or glob. Files may have different columns, but not conflicting types."""
    reader = spark.read.format("parquet").options(
        recursiveFileLookup="true", mergeSchema="true"
    )
    if schema is not None:
        reader = reader.schema(schema)
    return load_partition_dirs(spark, reader, pattern)


def read_mixed_parquet(
    spark: SparkSession, root: str, declared_schema: Schema | None = None
) -> DataFrame:
    """Read all files under ``root`` as one table, reconciling differences in columns and types.

    Columns in ``declared_schema`` are cast to their declared type and included even if no file has them.
    Other columns are widened where Spark supports it and otherwise cast to string, so no values are lost.
    """
    declared_schema = as_struct(declared_schema or StructType())
    scans = _build_scans_by_schema(spark, root)
    types_by_column = defaultdict(list)
    for scan in scans:
        for field in scan.schema:
            types_by_column[field.name].append(field.dataType)
    target_types = {
        name: StringType()
        for name, types in types_by_column.items()
        if not _can_widen(types)
    }
    target_types |= {field.name: field.dataType for field in declared_schema}
    converted = [_cast_columns(scan, target_types) for scan in scans] + [
        literal_table(spark, declared_schema)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), converted)


def _build_scans_by_schema(spark: SparkSession, root: str) -> list[DataFrame]:
    """Build one scan per distinct footer schema, each opening only the files with that schema.

    Files are selected by group (the ``family`` column): the Spark write job id, falling back to the parent
    directory. Individual paths are listed only for groups with mixed schemas.
    """

    def get_file_group(uri: Column) -> Column:
        return coalesce(
            nullif(regexp_extract(uri, _WRITE_JOB_ID_PATTERN, 1), lit("")),
            regexp_extract(uri, "^.*/", 0),
        )

    uri = col("uri")
    path = col("_metadata.file_path")
    with scratch_folder(spark) as scratch_dir:
        footers = materialize(
            _read_footers(spark, root).withColumn("family", get_file_group(uri)),
            scratch_dir,
        )
        file_groups = footers.groupBy("family").agg(
            (F.min("footer") == F.max("footer")).alias("agrees")
        )
        selector = when(col("agrees"), col("family")).otherwise(uri)
        schema_groups = (
            footers.join(file_groups, "family")
            .groupBy("footer")
            .agg(F.min(uri), collect_set(selector))
            .collect()
        )
    scans = []
    for _, sample_uri, selectors in sorted(schema_groups):
        reader = spark.read.format("parquet").schema(
            spark.read.parquet(unquote(sample_uri)).schema
        )
        scan = load_partition_dirs(spark, reader.options(**_DATA_FILE_OPTIONS), root)
        scans.append(
            scan.where(get_file_group(path).isin(selectors) | path.isin(selectors))
        )
    return scans


def _read_footers(spark: SparkSession, root: str) -> DataFrame:
    """Return each data file's ``uri`` and schema hash (``footer``), reading the footers on the executors."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for uri in batch["uri"].to_pylist():
                file_system, path = pyarrow.fs.FileSystem.from_uri(
                    re.sub("^s3[an]:", "s3:", uri)
                )
                schemas.append(
                    str(
                        pyarrow.parquet.read_schema(
                            path, filesystem=file_system
                        ).remove_metadata()
                    )
                )
            yield batch.append_column("footer", pa.array(schemas, pa.string()))

    reader = spark.read.format("binaryFile").options(**_DATA_FILE_OPTIONS)
    file_uris = load_partition_dirs(spark, reader, root).select(
        col("_metadata.file_path").alias("uri")
    )
    return file_uris.mapInArrow(read_footers, "uri string, footer string").withColumn(
        "footer", md5("footer")
    )


def _can_widen(types: Sequence[DataType]) -> bool:
    """Return whether ``unionByName`` can widen these types to a common type."""
    if all(isinstance(dtype, ArrayType) for dtype in types):
        return _can_widen([dtype.elementType for dtype in types])
    if all(isinstance(dtype, StructType) for dtype in types):
        names = {name for dtype in types for name in dtype.fieldNames()}
        return all(
            _can_widen(
                [dtype[name].dataType for dtype in types if name in dtype.fieldNames()]
            )
            for name in names
        )
    return len(set(types)) == 1 or all(
        isinstance(dtype, NumericType) for dtype in types
    )


def _cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    def cast_column(index: int, name: str, source_type: DataType) -> Column:
        column = df[index]
        target_type = target_types.get(name, source_type)
        if target_type == StringType() and isinstance(
            source_type, (ArrayType, MapType, StructType)
        ):
            column = to_json(column)
        return column.try_cast(target_type).alias(name)

    return df.select(
        *(
            cast_column(index, field.name, field.dataType)
            for index, field in enumerate(df.schema)
        )
    )
