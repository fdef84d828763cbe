"""Load whatever header CSV exports a folder holds, with column types taken from all values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The column type that each detected type is loaded as. Whole numbers beyond 64 bits stay exact.
LOADED = {"integer": "bigint", "number": "double", "timestamp": "timestamp_ntz", "text": "string"}
LONG_DIGITS = 18


def export_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """The files (or folders of part files) named ``<table>.csv`` in a folder, by table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = {status.getPath().getName(): status.getPath().toString() for status in listed}
    return {name.removesuffix(".csv"): found[name] for name in sorted(found) if name.endswith(".csv")}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV export with text columns; empty fields are null, quoted or not.

    Spark reads its path as a pattern, so it may not hold brackets, braces, ``*`` or ``?``.
    """
    return (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", "").option("emptyValue", "").csv(path))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _value(name: str) -> Column:
    return F.nullif(_quoted(name), F.lit(""))


def column_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its place, type, longest value, and the numbers of rows and values.

    Every table is reduced to one row while it is read, and all of them in one job.
    """
    def facts(table: str, rows: DataFrame) -> DataFrame:
        def one(place: int, name: str) -> Column:
            value = _value(name)
            other = lambda fits: F.count(F.when(value.isNotNull() & ~fits, 1))
            time = value.rlike(TIME) & value.try_cast("timestamp_ntz").isNotNull()
            return F.struct(F.lit(name).alias("column_name"), F.lit(place).alias("position"), F.count(value).alias("filled"),
                            other(value.rlike(INTEGER)).alias("not_integer"), other(value.rlike(NUMBER)).alias("not_number"),
                            other(time).alias("not_time"), F.max(F.length(value)).alias("longest"))

        return rows.agg(F.count(F.lit(1)).alias("row_count"), F.array(
            *[one(place, name) for place, name in enumerate(rows.columns, 1)]).alias("facts")).select(
            F.lit(table).alias("table_name"), "row_count", F.inline("facts"))

    kind = (F.when(F.col("filled") == 0, "text").when(F.col("not_integer") == 0, "integer")
            .when(F.col("not_number") == 0, "number").when(F.col("not_time") == 0, "timestamp").otherwise("text"))
    return reduce(DataFrame.unionByName, [facts(*item) for item in tables.items()]).select(
        "table_name", "column_name", "position", kind.alias("type"), "row_count", "filled", "longest")


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Make every ``<table>.csv`` in the folder a view of that name with typed columns.

    Commas, quotes, line breaks and outer spaces inside values survive; an empty field is null.
    A column is an integer, a number or a timestamp if all its values are, else text. Returns
    table_name, column_name, position, type, row_count and filled (values that are not null).
    """
    tables = {name: read_text(spark, path) for name, path in export_paths(spark, folder).items()}
    if not tables:
        raise ValueError(f"{folder} holds no .csv exports")
    facts = column_facts(tables).collect()  # one row per column
    for table, rows in tables.items():
        types = {f["column_name"]: "decimal(38,0)" if f["type"] == "integer" and f["longest"] > LONG_DIGITS else
                 LOADED[f["type"]] for f in facts if f["table_name"] == table}
        rows.select(*[_value(c).cast(types[c]).alias(c) for c in rows.columns]).createOrReplaceTempView(f"`{table}`")
    return spark.createDataFrame([tuple(f)[:-1] for f in facts], "table_name string, column_name string, position int, "
                                                                 "type string, row_count bigint, filled bigint")
