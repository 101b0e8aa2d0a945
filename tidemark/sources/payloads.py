"""Landed vendor payloads: triage, decoding and quarantine.

Bodies are JSON text of up to tens of kilobytes.  Triage reads only the
top-level keys (``json_object_keys`` skips nested values); decoding uses
``from_json`` with a declared map schema, then ``explode`` and ``try_cast``.
Each entry is parsed on its own, so a malformed one never costs its payload's others.
Everything is a per-row projection, so payloads never leave their partition
until the final newest-wins reduction on the bar key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Top-level keys of stock bodies and the interval each one carries, in priority order.
STOCK_SERIES = (
    ("Time Series (Daily)", "daily"),
    ("Weekly Time Series", "weekly"),
    ("Monthly Time Series", "monthly"),
)
FX_SERIES = "Time Series FX (Daily)"
ECONOMIC_DATA = "data"
DATA_KEYS = (*[k for k, _ in STOCK_SERIES], FX_SERIES, ECONOMIC_DATA)
# Entry fields of price bodies, in order open, high, low, close, volume.
PRICE_FIELDS = ("1. open", "2. high", "3. low", "4. close")
VOLUME_FIELD = "5. volume"
MIN_BODY_CHARS = 50
RATE_LIMIT_TEXT = "API call frequency"

# Entry date -> the entry's own JSON text.
_ENTRIES = MapType(StringType(), StringType())
_FIELDS = MapType(StringType(), StringType())
STOCK_SCHEMA = StructType([StructField(k, _ENTRIES, True) for k, _ in STOCK_SERIES])
FX_SCHEMA = StructType([StructField(FX_SERIES, _ENTRIES, True)])
ECONOMIC_SCHEMA = StructType([StructField(ECONOMIC_DATA, ArrayType(MapType(StringType(), StringType())), True)])

# A decimal number as text, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def is_json_object(body: Column) -> Column:
    """Whether ``body`` is one strict JSON object with nothing before or behind it.

    Spark's parsers stop at the object's end and ignore what follows.  So the
    body must also end where it should as the value of a key in a larger
    object, whose other key no body can name by chance.
    """
    strict = F.from_json(body, _FIELDS, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    other = F.concat(F.lit("k"), F.hex(F.xxhash64(body)))
    around = F.concat(F.lit('{"body":'), body, F.lit(',"'), other, F.lit('":0}'))
    alone = F.json_object_keys(around) == F.array(F.lit("body"), other)
    return strict.isNotNull() & F.coalesce(alone, F.lit(False))


def triage_status(body: Column) -> Column:
    """``short``, ``invalid_json``, ``error``, ``rate_limit``, ``no_data`` or ``ok``; the first that applies."""
    keys = F.json_object_keys(body)
    note = F.get_json_object(body, "$.Note")
    return (
        F.when(F.length(body) < MIN_BODY_CHARS, F.lit("short"))
        .when(~is_json_object(body), F.lit("invalid_json"))
        .when(F.array_contains(keys, "Error Message"), F.lit("error"))
        .when(F.coalesce(note.contains(RATE_LIMIT_TEXT), F.lit(False)), F.lit("rate_limit"))
        .when(~F.arrays_overlap(keys, F.array(*[F.lit(k) for k in DATA_KEYS])), F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )


def triage_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.select("payload_id", "symbol", "fetched_at", triage_status(F.col("body")).alias("status"))


def is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_date_key(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else is null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _field_value(fields: Column, name: str) -> tuple[Column, Column]:
    """(value, ok): a missing field is 0; a present non-number is not ok."""
    present = F.map_contains_key(fields, name)
    raw = fields.getItem(name)
    ok = ~present | is_number(raw)
    value = F.when(~present, F.lit(0.0)).otherwise(F.trim(raw).try_cast("double"))
    return value, ok


def _decode_entries(entries: DataFrame, with_volume: bool) -> DataFrame:
    """Entry text in ``fields`` -> price columns and ``valid`` (numeric columns null when not valid).

    An entry that is no JSON object is not valid.
    """
    entries = entries.withColumn("fields", F.from_json("fields", _FIELDS))
    fields = F.col("fields")
    names = [*PRICE_FIELDS, *([VOLUME_FIELD] if with_volume else [])]
    out_names = ["open", "high", "low", "close", *(["volume"] if with_volume else [])]
    parsed = [_field_value(fields, n) for n in names]
    valid = fields.isNotNull()
    for _, ok in parsed:
        valid = valid & ok
    valid = F.coalesce(valid, F.lit(False))
    cols = []
    for (value, _), out in zip(parsed, out_names):
        v = F.when(valid, value)
        cols.append((v.try_cast("bigint") if out == "volume" else v).alias(out))
    others = [c for c in entries.columns if c != "fields"]
    return entries.select(*others, *cols, valid.alias("valid"))


def stock_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of a stock body: ``payload_id, symbol, fetched_at, interval, date_text, fields``.

    The first present series key (daily, weekly, monthly) decides the interval.
    """
    j = F.from_json(F.col("body"), STOCK_SCHEMA)
    chosen = None
    for key, interval in STOCK_SERIES:
        branch = F.struct(F.lit(interval).alias("interval"), j.getField(key).alias("entries"))
        cond = j.getField(key).isNotNull()
        chosen = F.when(cond, branch) if chosen is None else chosen.when(cond, branch)
    staged = payloads.where(is_json_object(F.col("body"))).select(
        "payload_id", "symbol", "fetched_at", chosen.alias("s")
    )
    staged = staged.where(F.col("s").isNotNull())
    return staged.select(
        "payload_id",
        "symbol",
        "fetched_at",
        F.col("s.interval").alias("interval"),
        F.explode("s.entries").alias("date_text", "fields"),
    )


def parse_bars(payloads: DataFrame) -> DataFrame:
    """Decoded stock entries ``payload_id, symbol, fetched_at, interval, date, OHLCV, valid``.

    A repeated payload row yields one set of rows.
    """
    decoded = _decode_entries(stock_entries(payloads), with_volume=True).dropDuplicates(["payload_id", "date_text"])
    return decoded.select(
        "payload_id",
        "symbol",
        "fetched_at",
        "interval",
        parse_date_key(F.col("date_text")).alias("date"),
        "date_text",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "valid",
    )


def parse_fx(payloads: DataFrame) -> DataFrame:
    """Currency entries with numeric fields; the pair name splits on ``/``."""
    j = F.from_json(F.col("body"), FX_SCHEMA)
    staged = payloads.where(is_json_object(F.col("body"))).select(
        "payload_id", "symbol", j.getField(FX_SERIES).alias("entries")
    )
    entries = staged.where(F.col("entries").isNotNull()).select(
        "payload_id", "symbol", F.explode("entries").alias("date_text", "fields")
    )
    decoded = _decode_entries(entries, with_volume=False).where("valid").dropDuplicates(["payload_id", "date_text"])
    parts = F.split(F.col("symbol"), "/", 2)
    return decoded.select(
        "payload_id",
        "symbol",
        F.element_at(parts, 1).alias("from_currency"),
        F.try_element_at(parts, F.lit(2)).alias("to_currency"),
        parse_date_key(F.col("date_text")).alias("date"),
        "open",
        "high",
        "low",
        "close",
    )


def parse_economic(payloads: DataFrame) -> DataFrame:
    """Economic list entries with a date and a numeric value, in long form.

    Entries lacking either key or with a non-number value are skipped; a date
    listed twice in one payload stays twice.
    """
    j = F.from_json(F.col("body"), ECONOMIC_SCHEMA)
    staged = payloads.where(is_json_object(F.col("body"))).select(
        "payload_id", "symbol", j.getField(ECONOMIC_DATA).alias("data")
    )
    entries = staged.where(F.col("data").isNotNull()).select(
        "payload_id", "symbol", F.posexplode("data").alias("pos", "e")
    ).dropDuplicates(["payload_id", "pos"])
    e = F.col("e")
    usable = F.coalesce(
        F.map_contains_key(e, "date") & F.map_contains_key(e, "value") & is_number(e.getItem("value")), F.lit(False)
    )
    return entries.where(usable).select(
        "payload_id",
        F.lower("symbol").alias("indicator"),
        F.try_to_date(e.getItem("date")).alias("date"),
        F.trim(e.getItem("value")).try_cast("double").alias("value"),
    )


def valid_dates(payloads: DataFrame, since: str = "1980-01-01") -> DataFrame:
    """Entry dates of ok stock payloads that parse as ``yyyy-MM-dd`` and fall on or after ``since``."""
    ok = payloads.where(triage_status(F.col("body")) == "ok")
    entries = stock_entries(ok).select("payload_id", "date_text")
    d = parse_date_key(F.col("date_text"))
    return entries.where(d >= F.lit(since).cast("date")).select("payload_id", d.alias("date")).distinct()


def newest_bars(decoded: DataFrame, keys=("symbol", "interval", "date")) -> DataFrame:
    """Per key, the entry of the greatest ``fetched_at``, then the greatest ``payload_id``."""
    order = F.struct("fetched_at", "payload_id")
    values = ("open", "high", "low", "close", "volume", "payload_id")
    picked = decoded.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("v"))
    return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
