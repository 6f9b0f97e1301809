"""Load the bank's extracts from Parquet or CSV with a header, and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from alertrisk.session import run_concurrently
from alertrisk.sources import paths
from alertrisk.sources.schemas import (
    SOURCE_FILE_NAMES,
    EXTRACT_SCHEMAS,
    OPTIONAL_COLUMNS,
    ExtractSchema,
)
from alertrisk.sources.store import VersionedTableStore

Tables = Mapping[str, DataFrame]


class Extracts(Tables):
    """Lazily loaded mapping of name to DataFrame for the eight extracts in a directory.

    An extract is read from ``NAME.parquet``, ``NAME.csv`` or its entry in ``SOURCE_FILE_NAMES``: a single file,
    or a directory of files with the same schema. It may also be a table published by ``load_extracts``.
    ``multi_line`` allows line breaks in quoted CSV fields, but makes files unsplittable (one task per file).
    """

    def __init__(self, spark: SparkSession, folder: str, multi_line: bool = False):
        self._spark = spark
        self._folder = folder
        self._multi_line = multi_line
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_extract(
                self._spark, EXTRACT_SCHEMAS[name], self.path(name), self._multi_line
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_SCHEMAS)

    def __len__(self) -> int:
        return len(EXTRACT_SCHEMAS)

    def opened(self, *names: str) -> Extracts:
        """Open the named extracts (all by default) concurrently and validate their columns."""
        run_concurrently(
            self._spark, [partial(self.__getitem__, name) for name in names or self]
        )
        return self

    def path(self, name: str) -> str:
        """Resolve the path of the named extract."""
        candidates = [f"{name}.parquet", f"{name}.csv", SOURCE_FILE_NAMES[name]]
        for candidate in candidates:
            if paths.exists(self._spark, f"{self._folder}/{candidate}"):
                return f"{self._folder}/{candidate}"
        if published_path := VersionedTableStore(self._spark, self._folder).location(
            name
        ):
            return published_path
        raise FileNotFoundError(f"{self._folder} holds no {' or '.join(candidates)}")

    def signature(self, *names: str) -> list[tuple]:
        """Return a fingerprint that changes when any named extract (all by default) is replaced or appended to."""
        return [
            (path, *paths.signature(self._spark, path))
            for path in map(self.path, names or self)
        ]


def read_extract(
    spark: SparkSession, schema: ExtractSchema, path: str, multi_line: bool = False
) -> DataFrame:
    """Read an extract and cast it to ``schema``. A malformed value or mismatched header fails the read."""
    if not path.endswith(".csv"):
        return conform_to_schema(spark.read.parquet(path), schema)
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )
    return conform_to_schema(raw_df.replace("NaN", None), schema)


def conform_to_schema(df: DataFrame, schema: ExtractSchema) -> DataFrame:
    """Match columns to ``schema`` by name, ignoring case and order, and cast them to the declared types."""
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_columns = [
        name
        for name in schema.columns
        if name not in source_fields and name not in OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise ValueError(
            f"extract {schema.name} lacks required columns: {', '.join(missing_columns)}"
        )
    target_types = dict(schema.columns)
    if schema.keeps_extra:
        target_types |= {
            name: DoubleType() for name in source_fields if name not in target_types
        }
    return df.selectExpr(
        *(
            f"{_cast_field_sql(source_fields.get(name), data_type)} AS `{name}`"
            for name, data_type in target_types.items()
        )
    )


def _cast_field_sql(field: StructField | None, target_type: DataType) -> str:
    if field is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    value_expr = f"`{field.name}`"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value_expr = f"nanvl({value_expr}, NULL)"
    elif isinstance(field.dataType, StringType) and isinstance(
        target_type, IntegralType
    ):
        # Upstream exports write integers as floats (e.g. 12.0) when the column contains nulls.
        value_expr = f"regexp_replace({value_expr}, '[.]0+$', '')"
    return f"CAST({value_expr} AS {target_type.simpleString()})"


def load_extracts(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool = False
) -> Tables:
    """Validate every header, then publish all eight extracts as typed Parquet tables.

    Extracts with a ``cust_id`` column are clustered by it, so single-customer lookups avoid a full scan.
    The output directory can be used as the input of any other job.
    """
    extracts = Extracts(spark, input_dir, multi_line).opened()
    store = VersionedTableStore(spark, output_dir)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return (
            store.publish_by_key(name, df, "cust_id")
            if "cust_id" in df.columns
            else store.publish(name, df)
        )

    return dict(
        zip(
            extracts,
            run_concurrently(
                spark, [partial(publish, *extract) for extract in extracts.items()]
            ),
        )
    )
