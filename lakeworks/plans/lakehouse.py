"""The lakehouse run: raw files → bronze → silver → typed warehouse tables → gold.

``lakehouse_refresh`` is one repeatable job over a raw root and a lake root:
every table is fully rebuilt from its inputs, so a rerun on unchanged input
leaves identical tables, and a failing step raises before any later step runs.
``rerun_sales_days`` replaces chosen day partitions of silver sales only, for
restarts after a stop. ``register_raw_zone`` infers and registers the raw
datasets and reports later schema changes without applying them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.relational import require_columns
from lakeworks.plans import retail
from lakeworks.session import load_table, run_dir
from lakeworks.sources import files
from lakeworks.sources.sinks import rebuild_table, write_day_partitioned, write_parquet

# The typed silver tables: declared column types, in column order.
SILVER_TABLES = {
    "silver.customers": [
        ("client_id", "bigint"), ("first_name", "varchar(256)"), ("last_name", "varchar(256)"),
        ("email", "varchar(512)"), ("registration_date", "date"), ("state", "varchar(128)")],
    "silver.user_profiles": [
        ("email", "varchar(512)"), ("full_name", "varchar(512)"), ("first_name", "varchar(256)"),
        ("last_name", "varchar(256)"), ("state", "varchar(128)"), ("birth_date", "date"),
        ("phone_number", "varchar(64)")],
    "silver.sales": [
        ("client_id", "bigint"), ("purchase_date", "date"), ("product_name", "varchar(256)"),
        ("price", "decimal(10,2)")],
}
GOLD_TABLE = "gold.user_profiles_enriched"


def _table_dir(lake_root: str, name: str) -> str:
    return f"{lake_root}/tables/{name.replace('.', '/')}"


def load_typed_tables(spark: SparkSession, outputs: dict[str, str], lake_root: str) -> DataFrame:
    """Create schemas silver and gold, recreate the typed silver tables and bulk-load them.

    ``outputs`` maps each table name to its silver Parquet output. Columns bind
    by name (a partition column comes back last from a Parquet read), each load
    replaces the table's files (INSERT OVERWRITE), and a text longer than its
    declared length fails the load. Returns (table_name, row_count) per table.
    """
    for schema in ("silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    counts = []
    for name, columns in SILVER_TABLES.items():
        cols = ", ".join(f"{c} {t}" for c, t in columns)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{_table_dir(lake_root, name)}'")
        source = spark.read.parquet(outputs[name]).select(*[c for c, _ in columns])
        source.write.insertInto(name, overwrite=True)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_silver(spark: SparkSession, bronze_sales: DataFrame, snapshots: DataFrame, profiles: DataFrame,
                 lake_root: str) -> dict[str, str]:
    """Write the three silver Parquet outputs; return table name → path."""
    paths = {"silver.sales": f"{lake_root}/silver/sales",
             "silver.customers": f"{lake_root}/silver/customers",
             "silver.user_profiles": f"{lake_root}/silver/user_profiles"}
    write_day_partitioned(retail.sales_silver(bronze_sales), paths["silver.sales"], "purchase_date",
                          copy_column="purchase_date_value")
    write_parquet(retail.customers_silver(snapshots), paths["silver.customers"])
    write_parquet(retail.profiles_silver(profiles), paths["silver.user_profiles"])
    return paths


def refresh_lake(spark: SparkSession, raw_sales: DataFrame, snapshots: DataFrame, profiles: DataFrame,
                 lake_root: str) -> DataFrame:
    """Run raw → bronze → silver → typed tables → gold; return the gold table."""
    bronze_path = f"{lake_root}/bronze/sales"
    write_parquet(retail.sales_bronze(raw_sales), bronze_path)
    paths = write_silver(spark, spark.read.parquet(bronze_path), snapshots, profiles, lake_root)
    load_typed_tables(spark, paths, lake_root)
    gold = retail.gold_profiles_enriched(spark.table("silver.customers"), spark.table("silver.user_profiles"))
    rebuild_table(gold, GOLD_TABLE, location=_table_dir(lake_root, GOLD_TABLE))
    return spark.table(GOLD_TABLE)


def lakehouse_refresh(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """The whole run over the files landed below ``raw_root``."""
    return refresh_lake(spark, files.read_raw_sales(spark, raw_root), files.read_raw_customers(spark, raw_root),
                        files.read_raw_profiles(spark, raw_root), lake_root)


def register_raw_tables(spark: SparkSession, raw_root: str, database: str,
                        names: tuple[str, str, str] = ("raw_sales", "raw_customers", "raw_user_profiles")) -> None:
    """Register the landed sales, customer dumps and profiles as text tables of one catalog database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    csv = {k: v for k, v in files.CSV_EXACT.items() if k != "quoteAll"}
    datasets = [("sales", "csv", files.RAW_SALES_COLUMNS, csv), ("customers", "csv", files.RAW_CUSTOMER_COLUMNS, csv),
                ("user_profiles", "json", files.RAW_PROFILE_COLUMNS, {})]
    for name, (folder, source, columns, options) in zip(names, datasets):
        spark.catalog.createTable(f"`{database}`.`{name}`", source=source, schema=files.text_schema(columns),
                                  path=f"{raw_root}/{folder}", recursiveFileLookup="true", **options)


def _raw_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    table = f"`{database}`.`{name}`"
    if not spark.catalog.databaseExists(f"`{database}`"):
        raise ValueError(f"the catalog has no database {database}")
    if not spark.catalog.tableExists(table):
        raise ValueError(f"the catalog has no table {database}.{name}")
    return spark.table(table)


def catalog_lakehouse_refresh(spark: SparkSession, database: str, sales: str, customers: str, profiles: str,
                              lake_root: str) -> DataFrame:
    """The whole run over raw tables that are found by name in the catalog.

    A customer row's snapshot date comes from the directory of its file, which the table scan still
    tells. An unknown database or table is named before anything is written.
    """
    raw = [_raw_table(spark, database, name) for name in (sales, customers, profiles)]
    return refresh_lake(spark, require_columns(raw[0], files.RAW_SALES_COLUMNS),
                        files.with_snapshot_dir(raw[1]), raw[2], lake_root)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def rerun_sales_days(spark: SparkSession, bronze_sales: DataFrame, silver_path: str,
                     days: Iterable | None = None) -> DataFrame:
    """Recompute silver sales for the days ``days`` and replace exactly those day partitions.

    Days with recomputed rows are replaced by one dynamic-overwrite write; a
    requested day without rows is emptied by a static-partition INSERT
    OVERWRITE through a temporary table over the dataset. Other days keep
    their files. By default every day (recomputed or already stored) is redone.
    """
    silver = retail.sales_silver(bronze_sales)
    existing = _stored_days(spark, silver_path)
    if days is None:
        wanted = silver.select("purchase_date").distinct().unionByName(existing).distinct()
    else:
        wanted = spark.createDataFrame([(d,) for d in days], "purchase_date date")
    redo = silver.join(wanted, "purchase_date", "left_semi")
    write_day_partitioned(redo.select(*retail.SALES_COLUMNS), silver_path, "purchase_date",
                          copy_column="purchase_date_value", only_present=True)
    emptied = (wanted.join(silver.select("purchase_date").distinct(), "purchase_date", "left_anti")
               .join(existing, "purchase_date", "left_semi"))
    stale = [r.purchase_date for r in emptied.collect()]
    if stale:
        _empty_partitions(spark, silver_path, stale)
    return retail.read_silver_sales(spark, silver_path)


def _stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The day partitions stored at ``path``, fixed before anything is rewritten.

    The day values come from the partition directory listing (one value per
    stored day), so they are read on the driver like any file listing.
    """
    days = ([r[0] for r in spark.read.parquet(path).select("purchase_date").distinct().collect()]
            if path_exists(spark, path) else [])
    return spark.createDataFrame([(d,) for d in days], "purchase_date date")


def _empty_partitions(spark: SparkSession, path: str, days: list) -> None:
    """Replace the given day partitions of the dataset at ``path`` with nothing."""
    name = f"lakeworks_tmp_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} (client_id bigint, product_name string, price decimal(10,2), "
              f"purchase_date_value date, purchase_date date) USING parquet "
              f"PARTITIONED BY (purchase_date) LOCATION '{path}'")
    try:
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (purchase_date = DATE '{day}') "
                      f"SELECT CAST(NULL AS BIGINT), CAST(NULL AS STRING), CAST(NULL AS DECIMAL(10,2)), "
                      f"CAST(NULL AS DATE) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _csv_reader(spark: SparkSession):
    return (spark.read.option("recursiveFileLookup", "true").option("samplingRatio", "1.0").option("header", "true")
            .option("inferSchema", "true").option("multiLine", "true").option("escape", '"'))


def _infer(spark: SparkSession, path: str, fmt: str):
    if fmt == "csv":
        return _csv_reader(spark).csv(path).schema
    return spark.read.option("recursiveFileLookup", "true").option("samplingRatio", "1.0").json(path).schema


def _csv_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """All CSV files below ``path``, one list for each distinct header row."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line")))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    # File paths come URL-encoded; a reader takes them plain.
    return [[unquote(file) for file in r["files"]]
            for r in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()]


def _widest(types: set[str]) -> str:
    """The narrowest type that CSV inference gives to a column with values of all ``types``."""
    for chain in (["int", "bigint", "decimal", "double"], ["date", "timestamp_ntz", "timestamp"]):
        if types and all(t.split("(")[0] in chain for t in types):
            return max(types, key=lambda t: (chain.index(t.split("(")[0]), t))
    return types.pop() if len(types) == 1 else "string"


def _infer_by_name(spark: SparkSession, groups: list[list[str]]) -> tuple[dict[str, str], set[str]]:
    """Column types over files with different headers, and the columns that every header has.

    Each group of files is inferred by itself. A column without values reads as string, so it counts for no type.
    """
    types, common = {}, None
    for paths in groups:
        rows = _csv_reader(spark).csv(paths)
        quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in rows.columns}
        filled = rows.agg(*[F.count(c) for c in quoted.values()]).first()
        for field, values in zip(rows.schema.fields, filled):
            types.setdefault(field.name, set()).update([field.dataType.simpleString()] if values else [])
        common = set(quoted) if common is None else common & set(quoted)
    return {c: _widest(found) for c, found in types.items()}, common or set()


def register_raw_zone(spark: SparkSession, raw_root: str, datasets: dict[str, str],
                      database: str = "default") -> DataFrame:
    """Infer each raw dataset's schema and register it as ``raw_<name>``; report changes.

    ``datasets`` maps a dataset directory name below ``raw_root`` to its file
    format (``csv`` or ``json``). A new table is registered with the schema
    inferred from all its files. A table that already exists keeps its
    registered schema; all files are compared with it and differences are
    reported as added, removed or retyped columns, never applied. JSON inference
    merges every record of every file. For CSV the header of every file counts:
    a column is removed when some file lacks it. As inference reads columns by
    position, files with different headers are inferred apart and merged by name.
    """
    rows = []
    for name, fmt in datasets.items():
        path = f"{raw_root}/{name}"
        table = f"{database}.raw_{name}"
        if spark.catalog.tableExists(table):
            old = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
            groups = _csv_files_by_header(spark, path) if fmt == "csv" else []
            if len(groups) > 1:
                new, common = _infer_by_name(spark, groups)
                lacking = {c for c in old if c not in common}
            else:
                new = {f.name: f.dataType.simpleString() for f in _infer(spark, path, fmt).fields}
                lacking = {c for c in old if c not in new}
            changes = ([f"added {c} {t}" for c, t in new.items() if c not in old]
                       + [f"removed {c}" for c in old if c in lacking]
                       + [f"retyped {c} {old[c]} -> {t}" for c, t in new.items() if c in old and old[c] != t])
            rows.append((table, path, "changed" if changes else "unchanged", changes))
        else:
            inferred = _infer(spark, path, fmt)
            options = {"path": path, "recursiveFileLookup": "true"}
            if fmt == "csv":
                options.update({"header": "true", "multiLine": "true", "escape": '"'})
            spark.catalog.createTable(table, source=fmt, schema=inferred, **options)
            rows.append((table, path, "created", []))
    return spark.createDataFrame(rows, "table_name string, location string, status string, "
                                       "changes array<string>")


def silver_warehouse_load_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write the silver outputs of the tables in ``root`` and load the typed tables from them."""
    lake_root = lake_root or run_dir(spark, "lake")
    paths = write_silver(spark, retail.sales_bronze(load_table(spark, root, "raw_sales")),
                         load_table(spark, root, "customer_snapshots"),
                         load_table(spark, root, "user_profiles"), lake_root)
    return load_typed_tables(spark, paths, lake_root)


RENTAL_CSV_TABLES = ["film", "category", "film_category", "actor", "film_actor", "inventory", "rental",
                     "payment"]


def load_rental_tables(spark: SparkSession, csv_root: str, schemas: dict | None = None) -> dict[str, DataFrame]:
    """Read each rental table's header CSV export below ``csv_root/<table>``.

    Types are inferred unless ``schemas`` gives a table's schema, which skips
    the inference pass over the file.
    """
    schemas = schemas or {}
    return {t: files.csv_scan(spark, f"{csv_root}/{t}", schemas.get(t)) for t in RENTAL_CSV_TABLES}


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: name, column types and row count."""
    parts = []
    for name, df in tables.items():
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(types).alias("columns"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
