"""Declared schemas of the chain's tables and a reader that enforces them.

Tables are read with an explicit ``StructType`` and never inferred, so a job
fails early when an export changes shape, and Parquet column pruning and filter
pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, TS, NTZ, D = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.DateType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "company": _fields(
        ("company_id", L), ("name", S), ("additional_hours", I), ("currency", S)
    ),
    "hotel": _fields(
        ("hotel_id", L), ("company_id", L), ("code", S), ("name", S), ("tz", S)
    ),
    "room": _fields(
        ("room_id", L), ("product_id", L), ("hotel_id", L), ("name", S),
        ("category", S), ("floor", I), ("capacity", I), ("list_price", MONEY),
        ("status", S), ("color", I),
    ),
    "partner": _fields(
        ("partner_id", L), ("name", S), ("country", S), ("birthday_date", D),
        ("vat", S), ("street", S), ("city", S), ("phone", S), ("email", S),
        ("lang", S), ("company_id", L),
    ),
    "folio": _fields(
        ("folio_id", L), ("name", S), ("partner_id", L), ("hotel_id", L),
        ("checkin_date", NTZ), ("checkout_date", NTZ), ("duration", I),
        ("state", S), ("invoice_status", S), ("hotel_policy", S),
        ("amount_untaxed", MONEY), ("amount_tax", MONEY), ("currency", S),
        ("companion_ids", T.ArrayType(L, True)), ("notes", S),
    ),
    "folio_line": _fields(
        ("line_id", L), ("folio_id", L), ("line_type", S), ("seq", I),
        ("product_id", L), ("name", S), ("checkin_date", NTZ),
        ("checkout_date", NTZ), ("qty", I), ("price_unit", MONEY),
        ("tax_rate", RATE),
    ),
    "booking": _fields(
        ("booking_id", L), ("room_id", L), ("folio_id", L), ("check_in", NTZ),
        ("check_out", NTZ), ("status", S),
    ),
    "payment": _fields(
        ("payment_id", L), ("folio_id", L), ("partner_id", L), ("company_id", L),
        ("name", S), ("partner_type", S), ("payment_type", S), ("journal", S),
        ("amount", MONEY), ("currency", S), ("payment_date", D), ("state", S),
        ("communication", S), ("create_uid", L),
    ),
    "move_line": _fields(
        ("move_line_id", L), ("payment_id", L), ("seq", I), ("debit", MONEY),
        ("credit", MONEY),
    ),
    "vehicle": _fields(
        ("vehicle_id", L), ("name", S), ("license_plate", S), ("driver_id", L)
    ),
    "invoice": _fields(
        ("invoice_id", L), ("number", S), ("partner_id", L), ("vehicle_id", L),
        ("folio_id", L), ("date_invoice", D), ("amount_total_signed", MONEY),
        ("currency", S), ("state", S),
    ),
    "desk_event": _fields(
        ("event_id", L), ("event_ts", TS), ("received_ts", TS), ("hotel_id", L),
        ("folio_id", L), ("room_id", L), ("kind", S), ("amount", MONEY),
        ("status", S), ("source", S),
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one data folder.

    ``Tables(spark, path).folio`` reads ``folio`` once per instance; every
    operator receives plain DataFrames, so callers may substitute any of them
    (a filtered snapshot, a test fixture) by assigning the attribute.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __setattr__(self, name: str, value) -> None:
        if name in SCHEMAS:
            self._frames[name] = value
        else:
            object.__setattr__(self, name, value)
