"""Small embedded test databases and a recorder for the statements they execute."""

import pickle
import sqlite3
import time
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyfan import ConnectionSettings, DbApiSource, JdbcSource, Scan, embedded_database

ITEM_SCHEMA = "id bigint, label string, channel int, amount double"

# Synthetic test data, including the labels that look like SQL injection attempts.
EDGE_CASE_LABELS = [
    "a",
    "a ",
    "A",
    "",
    " ",
    None,
    "NULL",
    "O'B",
    "x' OR '1'='1",
    "\\",
    "a\\'",
    "?",
    "%s",
    "--",
    "区画",
]
ITEMS = [
    (
        item_id,
        EDGE_CASE_LABELS[item_id % 15],
        [0, 1, -1, None][item_id % 4],
        None if item_id % 7 == 0 else item_id / 4,
    )
    for item_id in [*range(70), 3, 3, 20]
]

# Values of each key type that are easily corrupted in a round trip through Spark.
TYPED_KEYS = {
    "int": [-(2**31), 2**31 - 1, 0],
    "bigint": [-(2**63), 2**63 - 1, 2**53, 2**53 + 1],
    "decimal(12,2)": [Decimal("-9999999999.99"), Decimal("0.10"), Decimal("0.00")],
    "float": [0.10000000149011612, 1.0, 1.0000001192092896, -3.0000000054977558e38],
    "double": [0.1, 0.3, 0.30000000000000004, 1e-300, -1e300],
    "date": [date(1900, 1, 2), date(2024, 2, 29), date(2199, 12, 31)],
    "timestamp_ntz": [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59),
    ],
    "boolean": [True, False],
}


def write_parquet(path, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )


class ConnectionRecorder:
    """Wraps a connection factory and logs connection activity to files shared by all workers."""

    def __init__(self, folder):
        self.folder = folder
        folder.mkdir()

    def wrap(self, connect, before_statement=None):
        folder = self.folder

        def record_event(*event):
            (folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(
                pickle.dumps(event)
            )

        def on_statement(sql, params):
            record_event("statement", sql, tuple(params))
            if before_statement:
                before_statement(sql, params)

        def wrap_cursor(cursor):
            def execute(sql, params=()):
                on_statement(sql, params)
                cursor.execute(sql, params)
                wrapper.description = cursor.description

            def create_relation(sql, params=()):
                on_statement(sql, params)
                return cursor.sql(sql, params=params)

            delegated = [
                name
                for name in ("to_arrow_reader", "fetchmany", "close")
                if hasattr(cursor, name)
            ]
            wrapper = SimpleNamespace(
                execute=execute, **{name: getattr(cursor, name) for name in delegated}
            )
            if hasattr(cursor, "sql"):
                wrapper.sql = create_relation
            return wrapper

        def connect_and_record():
            connection = connect()
            record_event("open")

            def close():
                record_event("close")
                connection.close()

            return SimpleNamespace(
                cursor=lambda: wrap_cursor(connection.cursor()), close=close
            )

        return connect_and_record

    def events(self):
        return [
            pickle.loads(path.read_bytes()) for path in sorted(self.folder.iterdir())
        ]

    def statements(self):
        """Return the recorded statements as ``(sql, params)`` pairs, excluding zero-row schema probes."""
        return [
            event[1:]
            for event in self.events()
            if event[0] == "statement" and "1 = 0" not in event[1]
        ]

    def fetches(self):
        return [
            (sql, params) for sql, params in self.statements() if " AS key_" not in sql
        ]

    def open_connections(self):
        """Return the number of open connections after each event."""
        counts = [0]
        for event_type, *_ in self.events():
            counts.append(counts[-1] + {"open": 1, "close": -1}.get(event_type, 0))
        return counts


class Database:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / f"database-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self.log = None

    def with_items(self, rows=ITEMS):
        return self.load("items", ITEM_SCHEMA, rows)

    def source(self, before_statement=None, retry_wait=0, **options):
        """Create a source whose activity is recorded in a new ``log``."""
        self.log = ConnectionRecorder(self.folder / f"log-{uuid.uuid4().hex}")
        connect = self.log.wrap(self.settings(), before_statement)
        return DbApiSource(self.spark, connect, retry_wait=retry_wait, **options)

    def declare(self, description, schema=ITEM_SCHEMA, **key_types):
        """Return the scan or lookup with explicit types where this database doesn't report them."""
        return description


class DuckDb(Database):
    def load(self, table, schema, rows):
        write_parquet(self.folder / f"{table}.parquet", schema, rows)
        return self

    def settings(self):
        return embedded_database(
            self.spark, {path.stem: str(path) for path in self.folder.glob("*.parquet")}
        )


class Sqlite(Database):
    def load(self, table, schema, rows):
        with closing(self.settings()()) as connection, connection:
            connection.execute("PRAGMA journal_mode = WAL")
            connection.execute(f"DROP TABLE IF EXISTS {table}")
            connection.execute(
                f"CREATE TABLE {table} ({schema.replace('string', 'text')})"
            )
        return self.insert(table, rows)

    def insert(self, table, rows):
        with closing(self.settings()()) as connection, connection:
            for row in rows:
                connection.execute(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", row
                )
        return self

    def settings(self):
        return ConnectionSettings(
            sqlite3.__name__, {"database": str(self.folder / "test.db"), "timeout": 60}
        )

    def declare(self, description, schema=ITEM_SCHEMA, **key_types):
        if not isinstance(description, Scan):
            return replace(description, schema=schema)
        column_types = dict(
            column.split() for column in f"{schema}, {ITEM_SCHEMA}".split(", ")
        )
        return replace(
            description, schema=schema, key_types={**column_types, **key_types}
        )


class Derby(Database):
    # Spark-to-Derby mapping for types whose names differ.
    TYPES = {
        "string": "VARCHAR(200)",
        "binary": "VARCHAR(16) FOR BIT DATA",
        "float": "REAL",
        "timestamp_ntz": "TIMESTAMP",
    }

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.url = f"jdbc:derby:memory:{self.folder.name};create=true"
        self.tables = set()

    def load(self, table, schema, rows):
        columns = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]
        columns_ddl = ", ".join(
            f"{name} {self.TYPES.get(spark_type, spark_type)}"
            for name, spark_type in columns
        )
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            if table in self.tables:
                connection.createStatement().execute(f"DROP TABLE {table}")
            connection.createStatement().execute(
                f"CREATE TABLE {table} ({columns_ddl})"
            )
            insert = connection.prepareStatement(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})"
            )
            for row in rows:
                for param_index, value in enumerate(row, start=1):
                    if columns[param_index - 1][1] == "binary":
                        insert.setBytes(param_index, value)
                    else:
                        insert.setString(
                            param_index, None if value is None else str(value)
                        )
                insert.execute()
        self.tables.add(table)
        return self

    def source(self, **options):
        return JdbcSource(self.spark, self.url, **options)


def fail_on(value):
    """Return a hook that fails every statement with ``value`` among its bind parameters."""

    def raise_if_bound(_, params):
        if value in params:
            raise ConnectionError("the database went away")

    return raise_if_bound
