"""Bronze layer: JSON Lines storage that preserves each record exactly as received."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    rtrim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lauter.functions import json
from lauter.operators.counts import count_by
from lauter.operators.fields import with_record_flag
from lauter.schema import Schema, as_struct, text_schema
from lauter.storage.layout import (
    SINGLE_PARTITION_COLUMN,
    load_partition_dirs,
    write_folders,
)

# Compressed files are not splittable, so cap each at roughly what a single task should read.
_MAX_FILE_LINES = 500_000


@dataclass(frozen=True)
class BronzeTable:
    """A JSON Lines table under ``root`` with lines like ``{"page":3,"pos":0,"record":{...}}``.

    ``position`` is the schema of the columns that locate a record in its source; those listed in
    ``partition_by`` become partition columns. They are stored outside the record, so they cannot
    collide with source fields. Input that is not a JSON object is stored as text under ``unparsed``.
    ``compression`` is the Hadoop codec for new files, such as gzip.
    """

    spark: SparkSession
    root: str
    position: Schema = "ingest_seq bigint"
    partition_by: Sequence[str] = ()
    compression: str | None = None

    @property
    def position_columns(self) -> list[str]:
        """The column names in ``position``. Sorting by them gives ingestion order."""
        return as_struct(self.position).fieldNames()

    def land(self, raw_df: DataFrame, emptied: DataFrame | None = None) -> int:
        """Write ``raw_line`` with its position columns and return the number of lines written.

        Overwrites only the partitions that receive lines, and clears those listed in ``emptied``.
        An empty or failed batch changes nothing. There is no shuffle: each task writes one file
        per output partition that it has lines for.
        """
        observation = Observation()
        lines = self._to_lines(raw_df)
        if emptied is not None:
            lines = lines.unionByName(
                emptied.select(*self.partition_by, lit("").alias("value"))
            )
        lines = lines.observe(observation, count_if(col("value") != "").alias("lines"))
        self._write(lines, replace=True)
        return observation.get["lines"]

    def append(self, raw_df: DataFrame) -> None:
        """Like ``land``, but append new files for ``record_stream`` to pick up."""
        self._write(self._to_lines(raw_df), replace=False)

    def raw_lines(self) -> DataFrame:
        """Return the position columns, the original text as ``raw_line``, and ``is_record``."""
        stored_df = self._load(
            self._stored_schema(StringType()).add("unparsed", StringType())
        )
        line = coalesce("record", "unparsed")
        is_record = col("record").isNotNull()
        return stored_df.select(
            *self.position_columns, line.alias("raw_line"), is_record.alias("is_record")
        )

    def line_counts(self, *group_columns: str) -> DataFrame:
        """Count stored lines as ``n_lines``, grouped by the given position columns."""
        return count_by(self._load(as_struct(self.position)), group_columns, "n_lines")

    def records(
        self,
        schema: Schema | None = None,
        text_fields: Sequence[str] = (),
        reserved: Sequence[str] = (),
    ) -> DataFrame:
        """Parse every line into its position columns and one column per record field.

        If ``schema`` is omitted, it is inferred with an extra full scan; ``text_fields`` are then
        forced to strings and included even if no record has them. A field whose name collides
        case-insensitively with another column or a ``reserved`` name gets a numeric suffix.
        """
        schema = self.infer_schema(text_fields) if schema is None else as_struct(schema)
        parse_schema = _numeric_fields_as_strings(schema)
        if _disambiguate_field_names(schema) == schema:
            stored_df = self._load(self._stored_schema(parse_schema))
        else:
            # The file reader rejects field names that differ only in case.
            stored_df = self._load(self._stored_schema(StringType()))
            stored_df = stored_df.withColumn(
                "record", explode(array(json.decode(col("record"), parse_schema)))
            )
        return self._unpack(stored_df, schema, reserved)

    def record_stream(self, schema: Schema) -> DataFrame:
        """Like ``records``, but stream files as they arrive under ``root``."""
        schema = as_struct(schema)
        reader = self.spark.readStream.schema(
            self._stored_schema(_numeric_fields_as_strings(schema))
        )
        return self._unpack(
            reader.options(**json.STRICT_JSON_OPTIONS).json(self.root), schema
        )

    def infer_schema(self, text_fields: Sequence[str] = ()) -> StructType:
        """Infer a lossless schema from all records, with ``text_fields`` first and typed as strings."""
        lines = load_partition_dirs(
            self.spark, self.spark.read.format("text"), self.root
        )
        stored_types = {
            field.name: field.dataType
            for field in json.infer_schema(lines.select("value"))
        }
        inferred = (
            stored_types["record"]
            if isinstance(stored_types.get("record"), StructType)
            else []
        )
        return StructType(
            [
                *text_schema(*text_fields),
                *(field for field in inferred if field.name not in text_fields),
            ]
        )

    def _write(self, lines: DataFrame, replace: bool) -> None:
        write_folders(
            lines,
            self.root,
            self.partition_by or [SINGLE_PARTITION_COLUMN],
            replace=replace,
            gathered="feed_id" in self.partition_by,
            file_format="text",
            max_file_rows=_MAX_FILE_LINES,
            options={"compression": self.compression} if self.compression else None,
        )

    def _to_lines(self, raw_df: DataFrame) -> DataFrame:
        """Serialize each ``raw_line`` to a JSON line in ``value``, alongside the partition columns."""
        raw = col("raw_line")
        inline_columns = [
            name for name in self.position_columns if name not in self.partition_by
        ]
        json_prefix = rtrim(json.encode(*inline_columns), lit("}"))
        # In valid JSON, line breaks only occur as whitespace between tokens, so replacing them is safe.
        single_line = F.replace(
            F.replace(raw, lit("\n"), lit(" ")), lit("\r"), lit(" ")
        )
        line = when(
            col("is_record"),
            concat(json_prefix, lit(',"record":'), single_line, lit("}")),
        )
        line = line.otherwise(json.encode(*inline_columns, raw.alias("unparsed")))
        partition_columns = self.partition_by or [
            lit("current").alias(SINGLE_PARTITION_COLUMN)
        ]
        return with_record_flag(raw_df).select(*partition_columns, line.alias("value"))

    def _stored_schema(self, record_type: DataType) -> StructType:
        schema = StructType(
            [*as_struct(self.position), StructField("record", record_type)]
        )
        return (
            schema
            if self.partition_by
            else schema.add(SINGLE_PARTITION_COLUMN, StringType())
        )

    def _load(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format("json").options(**json.STRICT_JSON_OPTIONS)
        return load_partition_dirs(
            self.spark, reader.schema(schema) if schema else reader, self.root
        )

    def _unpack(
        self, stored_df: DataFrame, schema: StructType, reserved: Sequence[str] = ()
    ) -> DataFrame:
        position_columns = self.position_columns
        schema = _disambiguate_field_names(schema, taken=[*position_columns, *reserved])
        record = col("record").cast(_numeric_fields_as_strings(schema))

        def extract_field(field: StructField) -> Column:
            value = record[field.name]
            return (
                value.try_cast(field.dataType)
                if isinstance(field.dataType, NumericType)
                else value
            )

        return stored_df.select(
            *position_columns,
            *(extract_field(field).alias(field.name) for field in schema),
        )


def _numeric_fields_as_strings(schema: StructType) -> StructType:
    """Retype top-level numeric fields as strings, so quoted numbers can be parsed and cast afterwards."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, NumericType)
                    else field.dataType
                ),
            )
            for field in schema
        ]
    )


def _disambiguate_field_names(
    data_type: DataType, taken: Iterable[str] = ()
) -> DataType:
    """Recursively add numeric suffixes to make sibling field names unique, ignoring case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _disambiguate_field_names(data_type.elementType), data_type.containsNull
        )
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in taken}
    fields = []
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{field.name}_{suffix}"
        used_names.add(name.lower())
        fields.append(
            StructField(name, _disambiguate_field_names(field.dataType), field.nullable)
        )
    return StructType(fields)
