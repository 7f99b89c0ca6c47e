"""Register published date partitions in the catalog so they can be queried with SQL."""

import uuid

from pyspark.sql import SparkSession

from dropgate.sources.hadoop import qualify_path
from dropgate.sources.versions import DayTable, DayVersions

# Table property recording the last version switch that was fully synced to the catalog.
_SYNCED_SWITCH_PROPERTY = "dropgate.switch"


def generate_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def register_table(name: str, versions: DayVersions, table: DayTable) -> None:
    """Register ``table`` as an external table, or sync its partitions if it already exists.

    Each date partition points to the folder of its current version. Only partitions whose version
    changed since the last sync are updated, each with a single location change, so a query sees
    either a partition's old rows or its new ones. The next call completes an interrupted sync.

    Dropping the table leaves the data files in place. Raises ``ValueError`` if ``name`` is already
    registered at another location, since queries would silently read the wrong rows.
    """
    spark = versions.spark
    snapshot = versions.snapshot()
    root = qualify_path(spark, versions.root)
    identifier = f"IDENTIFIER({_quote_sql_literal(name)})"
    if spark.catalog.tableExists(name):
        _require_location(spark, name, f"{root}/catalog")
        last_synced = int(
            dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())[
                _SYNCED_SWITCH_PROPERTY
            ]
        )
        existing_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        }
    else:
        _create_table(spark, identifier, table, f"{root}/catalog")
        last_synced, existing_partitions = 0, set()

    new_partitions = []
    for day, current in snapshot.days.items():
        if current.since > last_synced:
            partition_spec = (
                f"PARTITION ({table.by} = {_quote_sql_literal(table.value(day))})"
            )
            location = root + table.folder(current.version, day).removeprefix(
                versions.root
            )
            if f"{table.by}={table.value(day)}" in existing_partitions:
                spark.sql(
                    f"ALTER TABLE {identifier} {partition_spec} SET LOCATION {_quote_sql_literal(location)}"
                )
            else:
                new_partitions.append(
                    f"{partition_spec} LOCATION {_quote_sql_literal(location)}"
                )
    if new_partitions:
        spark.sql(f"ALTER TABLE {identifier} ADD {' '.join(new_partitions)}")
    spark.sql(
        f"ALTER TABLE {identifier} SET TBLPROPERTIES ('{_SYNCED_SWITCH_PROPERTY}' = '{snapshot.number}')"
    )
    spark.catalog.refreshTable(name)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(
    spark: SparkSession, identifier: str, table: DayTable, location: str
) -> None:
    partition_ddl = f"{table.by} {'date' if table.by == 'batch_date' else 'string'}"
    options = ", ".join(
        f"{key} {_quote_sql_literal(value)}" for key, value in table.options.items()
    )
    spark.sql(
        f"CREATE TABLE {identifier} ({table.schema}, {partition_ddl}) USING {table.file_format} "
        + (f"OPTIONS ({options}) " if options else "")
        + f"PARTITIONED BY ({table.by}) LOCATION {_quote_sql_literal(location)} "
        + f"TBLPROPERTIES ('{_SYNCED_SWITCH_PROPERTY}' = '0')"
    )


def _require_location(spark: SparkSession, name: str, expected_location: str) -> None:
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER({_quote_sql_literal(name)})"
    ).collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    if not locations or qualify_path(spark, locations[-1]) != expected_location:
        raise ValueError(
            f"Table {name} exists already and is not stored at {expected_location}"
        )
