"""Parse delivered account-transaction files with varying column layouts and quarantine invalid lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StringType

from alertrisk.functions.expressions import to_select_exprs, with_sql_columns
from alertrisk.sources import paths
from alertrisk.sources.schemas import EXTRACT_SCHEMAS, OPTIONAL_COLUMNS

COLUMNS = {
    name: data_type
    for name, data_type in EXTRACT_SCHEMAS["dp"].columns.items()
    if name not in OPTIONAL_COLUMNS
}
# Strings that upstream systems use to represent null.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

_LOAD_DIR_PATTERN = re.compile(r"load=(\d{6})")
_PARSED_LINE_SCHEMA = ", ".join(
    ["file_name string, line_no int, status string, text string"]
    + [f"{name} {data_type.simpleString()}" for name, data_type in COLUMNS.items()]
)


def _split_fields(df: DataFrame, line_col: str) -> DataFrame:
    """Split the CSV lines in ``line_col`` into an unquoted ``fields`` array, or null if a quote is stray or unclosed.

    The regex skips text it cannot match, so a line is valid if and only if rejoining its tokens reproduces it.
    """
    tokens_expr = f"""regexp_extract_all(concat(',', {line_col}), r',("(?:[^"]++|"")*+"|[^,"]*+)')"""
    unquote_expr = """if(startswith(piece, '"'), replace(substr(piece, 2, length(piece) - 2), '""', '"'), piece)"""
    tokenized_df = with_sql_columns(
        df, pieces=f"""if(contains({line_col}, '"'), {tokens_expr}, NULL)"""
    )
    fields_expr = f"""CASE WHEN pieces IS NULL THEN split({line_col}, ',', -1)
                      WHEN array_join(pieces, ',') = {line_col} THEN transform(pieces, piece -> {unquote_expr}) END"""
    return with_sql_columns(tokenized_df, fields=fields_expr).drop("pieces")


def _parse_field_sql(text_col: str, data_type: DataType) -> str:
    """Build SQL that parses ``text_col`` as ``data_type``; malformed or out-of-range numbers become null."""
    if isinstance(data_type, StringType):
        return text_col
    if isinstance(data_type, DecimalType):
        return rf"if({text_col} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', try_cast({text_col} AS {data_type.simpleString()}), NULL)"
    return rf"try_cast(regexp_extract({text_col}, r'\A(-?[0-9]+)(\.0+)?\z') AS {data_type.simpleString()})"


def parse_deliveries(files_df: DataFrame) -> DataFrame:
    """Parse ``files_df(file_name, content)`` into one row per non-empty line after the header.

    ``status`` is the first match among ``bad_shape`` (invalid quoting, or a field count that differs from
    the header's), ``bad_value`` (a malformed or out-of-range number), ``missing_key`` and ``ok``. Valid lines
    populate the typed columns; invalid lines keep their raw ``text``. Lines are repartitioned in blocks
    before parsing so that a large file does not cause task skew.
    """
    file_lines_df = files_df.selectExpr(
        "file_name",
        r"split(regexp_replace(content, r'\A\x{FEFF}', ''), r'\r?\n', -1) AS lines",
    )
    header_names_expr = "transform(fields, name -> lower(name))"
    with_header_df = with_sql_columns(
        _split_fields(with_sql_columns(file_lines_df, header="lines[0]"), "header"),
        width="array_size(fields)",
        **{
            f"{name}_at": f"int(array_position({header_names_expr}, '{name}')) - 1"
            for name in COLUMNS
        },
    )
    lines_df = (
        with_header_df.selectExpr(
            "* EXCEPT (lines, header, fields)", "posexplode(lines) AS (position, text)"
        )
        .where("position > 0 AND text != ''")
        .selectExpr("*", "position DIV 256 AS block")
        .repartition("file_name", "block")
    )
    field_template = "if(get(fields, {0}_at) IN {1}, NULL, get(fields, {0}_at))"
    raw_df = with_sql_columns(
        _split_fields(lines_df, "text"),
        **{
            f"{name}_text": field_template.format(name, NULL_MARKERS)
            for name in COLUMNS
        },
    )
    typed_df = with_sql_columns(
        raw_df,
        **{
            name: _parse_field_sql(f"{name}_text", data_type)
            for name, data_type in COLUMNS.items()
        },
    )
    is_malformed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in COLUMNS
    )
    status_expr = f"""CASE WHEN (array_size(fields) = width) IS NOT TRUE THEN 'bad_shape'
                      WHEN {is_malformed} THEN 'bad_value'
                      WHEN cust_id IS NULL OR tx_date IS NULL THEN 'missing_key'
                      ELSE 'ok' END"""
    return with_sql_columns(typed_df, status=status_expr).selectExpr(
        "file_name",
        "position + 1 AS line_no",
        "status",
        "if(status = 'ok', NULL, text) AS text",
        *to_select_exprs(
            {name: f"if(status = 'ok', {name}, NULL)" for name in COLUMNS}
        ),
    )


class DeliveryLedger:
    """Append-only store of parsed lines, partitioned into ``root/load=N/kind=transactions`` and ``kind=quarantine``.

    Both partitions are committed in a single write, so an incomplete load is ignored and its files are reprocessed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def load(self, files_df: DataFrame) -> None:
        """Parse and store the files whose names are not in the ledger yet."""
        if self._complete_loads():
            files_df = files_df.join(
                self.lines().select("file_name").distinct(), "file_name", "left_anti"
            )
        load_id = max((int(match[1]) for match in self._loads()), default=0) + 1
        lines_df = with_sql_columns(
            parse_deliveries(files_df),
            kind="if(status = 'ok', 'transactions', 'quarantine')",
        )
        lines_df.write.partitionBy("kind").parquet(f"{self._root}/load={load_id:06d}")

    def lines(self) -> DataFrame:
        """Return all loaded lines in the output schema of ``parse_deliveries``."""
        return self._scan().drop("load", "kind")

    def transactions(self) -> DataFrame:
        """Return the valid lines with typed columns."""
        return (
            self._scan()
            .where("kind = 'transactions'")
            .select("file_name", "line_no", *COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their raw text and status."""
        return (
            self._scan()
            .where("kind = 'quarantine'")
            .select("file_name", "line_no", "status", "text")
        )

    def _loads(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _LOAD_DIR_PATTERN.fullmatch, paths.children(self._spark, self._root)
                ),
            )
        )

    def _complete_loads(self) -> list[str]:
        load_dirs = (f"{self._root}/{match[0]}" for match in self._loads())
        return [
            load_dir
            for load_dir in load_dirs
            if paths.is_complete(self._spark, load_dir)
        ]

    def _scan(self) -> DataFrame:
        schema = f"{_PARSED_LINE_SCHEMA}, load int, kind string"
        load_dirs = self._complete_loads()
        if not load_dirs:
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*load_dirs)
        )


def load_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DeliveryLedger:
    """Incrementally load new files from ``dp_files.parquet`` into the ``deliveries`` ledger."""
    ledger = DeliveryLedger(spark, f"{output_dir}/deliveries")
    ledger.load(spark.read.parquet(f"{input_dir}/dp_files.parquet"))
    return ledger
