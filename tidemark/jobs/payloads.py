"""Landed vendor payload jobs: triage, decoding and the full ingest.

Every job reads ``market_payloads`` with its declared schema.  Rejected
payloads and entries with non-numeric fields go to quarantine tables under
the job's run folder, so nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources import bars
from tidemark.sources import payloads as pl
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import read_table

BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def payloads_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_payloads")


def triage_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landed payload as ok or by its first failure reason; write the rejects to quarantine."""
    out = run_folder(spark, "triage_payloads")
    raw = payloads_of(spark, tables_dir)
    staged = raw.select("*", pl.triage_status(F.col("body")).alias("status"))
    overwrite_table(staged.where(F.col("status") != "ok").select("payload_id", "symbol", "fetched_at", "status", "body"),
                    f"{out}/quarantine_payloads")
    return staged.select("payload_id", "symbol", "fetched_at", "status")


# Reference SQL (DuckDB) shared by the payload oracles.
_DATA_KEYS = "['Time Series (Daily)', 'Weekly Time Series', 'Monthly Time Series', 'Time Series FX (Daily)', 'data']"
TRIAGE_CTE = f"""triaged AS (
  SELECT payload_id, symbol, function, fetched_at, body,
    CASE WHEN length(body) < 50 THEN 'short'
         WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
         WHEN list_contains(json_keys(body), 'Error Message') THEN 'error'
         WHEN coalesce(contains(json_extract_string(body, '$.Note'), 'API call frequency'), false) THEN 'rate_limit'
         WHEN NOT list_has_any(json_keys(body), {_DATA_KEYS}) THEN 'no_data'
         ELSE 'ok' END AS status
  FROM market_payloads
)"""

TRIAGE_PAYLOADS_SQL = "WITH " + TRIAGE_CTE + "\nSELECT payload_id, symbol, fetched_at, status FROM triaged"

_NUMBER = r"'\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'"


def _field_sql(field: str, out: str) -> tuple[str, str]:
    path = f"'$.\"{field}\"'"
    present = f"(json_extract(fields, {path}) IS NOT NULL)"
    raw = f"json_extract_string(fields, {path})"
    ok = f"(NOT {present} OR coalesce(regexp_full_match({raw}, {_NUMBER}), false))"
    value = f"(CASE WHEN NOT {present} THEN 0.0 ELSE TRY_CAST(trim({raw}) AS DOUBLE) END)"
    return ok, value


def _entries_sql(source: str, series_cases: list[tuple[str, str]]) -> str:
    kinds = " ".join(
        f"WHEN json_type(json_extract(body, '$.\"{key}\"')) = 'OBJECT' THEN '{name}'" for key, name in series_cases
    )
    series = " ".join(
        f"WHEN json_type(json_extract(body, '$.\"{key}\"')) = 'OBJECT' THEN json_extract(body, '$.\"{key}\"')"
        for key, _ in series_cases
    )
    return f"""src AS (SELECT DISTINCT payload_id, symbol, fetched_at, body FROM {source}
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
ser AS (SELECT payload_id, symbol, fetched_at, CASE {kinds} END AS interval, CASE {series} END AS series FROM src),
ent AS (SELECT payload_id, symbol, fetched_at, interval, k AS date_text,
  json_extract(series, '$."' || k || '"') AS fields
  FROM (SELECT *, unnest(json_keys(series)) AS k FROM ser WHERE interval IS NOT NULL))"""


def _decoded_sql(fields: list[tuple[str, str]]) -> str:
    parts = [_field_sql(f, o) for f, o in fields]
    valid = " AND ".join(ok for ok, _ in parts)
    cols = []
    for (f, o), (_, value) in zip(fields, parts):
        v = f"CASE WHEN {valid} THEN {value} END"
        cols.append(f"CAST(trunc({v}) AS BIGINT) AS {o}" if o == "volume" else f"{v} AS {o}")
    return (
        "dec AS (SELECT payload_id, symbol, fetched_at, interval, date_text, "
        "CASE WHEN regexp_full_match(date_text, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(date_text AS DATE) END AS date, "
        + ", ".join(cols)
        + f", {valid} AS valid FROM ent)"
    )


_STOCK = [(k, n) for k, n in pl.STOCK_SERIES]
_PRICE_FIELDS = [("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close")]
_BAR_FIELDS = _PRICE_FIELDS + [("5. volume", "volume")]


def parse_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode daily, weekly and monthly stock payloads into one row per entry; quarantine invalid entries."""
    out = run_folder(spark, "parse_bars")
    decoded = pl.parse_bars(payloads_of(spark, tables_dir))
    written = overwrite_table(decoded, f"{out}/decoded_entries")
    overwrite_table(written.where(~F.col("valid")), f"{out}/quarantine_entries")
    return written.select("payload_id", "symbol", "interval", "date", *BAR_COLUMNS, "valid")


PARSE_BARS_SQL = (
    "WITH "
    + _entries_sql("market_payloads", _STOCK)
    + ",\n"
    + _decoded_sql(_BAR_FIELDS)
    + "\nSELECT payload_id, symbol, interval, date, open, high, low, close, volume, valid FROM dec"
)


def parse_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode currency payloads into daily open, high, low, close rows per pair."""
    return pl.parse_fx(payloads_of(spark, tables_dir))


PARSE_FX_SQL = (
    "WITH "
    + _entries_sql("market_payloads", [(pl.FX_SERIES, "daily")])
    + ",\n"
    + _decoded_sql(_PRICE_FIELDS)
    + """
SELECT payload_id, symbol, split_part(symbol, '/', 1) AS from_currency,
  CASE WHEN contains(symbol, '/') THEN substr(symbol, strpos(symbol, '/') + 1) END AS to_currency,
  date, open, high, low, close
FROM dec WHERE valid"""
)


def parse_economic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode GDP, inflation and unemployment payloads into dated values in long form."""
    return pl.parse_economic(payloads_of(spark, tables_dir))


PARSE_ECONOMIC_SQL = f"""WITH src AS (
  SELECT DISTINCT payload_id, symbol, body FROM market_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
),
ent AS (SELECT payload_id, symbol, unnest(json_extract(body, '$.data[*]')) AS e FROM src)
SELECT payload_id, lower(symbol) AS indicator, TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS date,
  TRY_CAST(trim(json_extract_string(e, '$.value')) AS DOUBLE) AS value
FROM ent
WHERE json_extract(e, '$.date') IS NOT NULL AND json_extract(e, '$.value') IS NOT NULL
  AND coalesce(regexp_full_match(json_extract_string(e, '$.value'), {_NUMBER}), false)
"""


def valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry dates of ok stock payloads that parse as yyyy-MM-dd on or after 1980-01-01."""
    return pl.valid_dates(payloads_of(spark, tables_dir))


VALID_DATES_SQL = (
    "WITH "
    + TRIAGE_CTE
    + ",\n"
    + _entries_sql("triaged WHERE status = 'ok'", _STOCK).replace(
        "FROM triaged WHERE status = 'ok'\n  WHERE", "FROM triaged WHERE status = 'ok'\n  AND"
    )
    + """
SELECT DISTINCT payload_id, d AS date FROM (
  SELECT payload_id, CASE WHEN regexp_full_match(date_text, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(date_text AS DATE) END AS d FROM ent
) WHERE d >= DATE '1980-01-01'"""
)


def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage landed payloads, quarantine failures, and decode stock payloads into bar tables.

    Writes the rejected payloads and the non-numeric entries to quarantine
    tables and the daily, weekly and monthly bars as one table partitioned
    by interval.  The newest fetch of a key wins, then the greatest payload id.
    """
    out = run_folder(spark, "ingest_payloads")
    raw = payloads_of(spark, tables_dir)
    staged = raw.select("*", pl.triage_status(F.col("body")).alias("status"))
    overwrite_table(
        staged.where(F.col("status") != "ok").select("payload_id", "symbol", "fetched_at", "status", "body"),
        f"{out}/quarantine_payloads",
    )
    decoded = overwrite_table(pl.parse_bars(staged.where(F.col("status") == "ok")), f"{out}/decoded_entries")
    overwrite_table(decoded.where(~F.col("valid") | F.col("date").isNull()), f"{out}/quarantine_entries")
    usable = decoded.where(F.col("valid") & F.col("date").isNotNull())
    written = overwrite_table(pl.newest_bars(usable), f"{out}/bars", partition_by=["interval"])
    return written.select("symbol", "interval", "date", *BAR_COLUMNS, "payload_id")


INGEST_PAYLOADS_SQL = (
    "WITH "
    + TRIAGE_CTE
    + ",\n"
    + _entries_sql("triaged WHERE status = 'ok'", _STOCK).replace(
        "FROM triaged WHERE status = 'ok'\n  WHERE", "FROM triaged WHERE status = 'ok'\n  AND"
    )
    + ",\n"
    + _decoded_sql(_BAR_FIELDS)
    + """
SELECT symbol, interval, date, open, high, low, close, volume, payload_id FROM dec
WHERE valid AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, interval, date ORDER BY fetched_at DESC, payload_id DESC) = 1"""
)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every bar that a later fetch changed, with old and new values: the history that the vendor rewrote."""
    return bars.bar_revisions(read_table(spark, tables_dir, "bar_fetches"))


_VALUES = ", ".join(BAR_COLUMNS)


def _differing_sql(old: str, new: str) -> str:
    cases = ", ".join(f"CASE WHEN {old}.{c} IS DISTINCT FROM {new}.{c} THEN '{c}' END" for c in BAR_COLUMNS)
    return f"[x FOR x IN [{cases}] IF x IS NOT NULL]"


BAR_REVISIONS_SQL = f"""WITH d AS (SELECT DISTINCT symbol, date, fetched_at, {_VALUES} FROM bar_fetches),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS i FROM d),
r AS (SELECT b.symbol, b.date, b.fetched_at, a.fetched_at AS previous_fetched_at, {_differing_sql('a', 'b')} AS changed,
  a.close AS old_close, b.close AS new_close, a.volume AS old_volume, b.volume AS new_volume
  FROM n b JOIN n a ON a.symbol = b.symbol AND a.date = b.date AND a.i = b.i - 1)
SELECT * FROM r WHERE len(changed) > 0"""


def reconcile_bar_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the daily bars decoded from vendor payloads with the current fetched bars."""
    fetched = bars.current_bars(read_table(spark, tables_dir, "bar_fetches"), keep_null_close=True)
    return bars.reconcile_bars(fetched, ingest_payloads(spark, tables_dir).where(F.col("interval") == "daily"))


RECONCILE_BAR_SOURCES_SQL = f"""WITH p AS (SELECT * FROM ({INGEST_PAYLOADS_SQL}) WHERE interval = 'daily'),
f AS (SELECT * FROM bar_fetches QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1),
j AS (SELECT coalesce(f.symbol, p.symbol) AS symbol, coalesce(f.date, p.date) AS date, f.close AS fetched_close,
  p.close AS payload_close, f.symbol IS NOT NULL AS in_f, p.symbol IS NOT NULL AS in_p, {_differing_sql('f', 'p')} AS names
  FROM f FULL JOIN p ON f.symbol = p.symbol AND f.date = p.date)
SELECT symbol, date, CASE WHEN NOT in_p THEN 'only_fetched' WHEN NOT in_f THEN 'only_payload'
    WHEN len(names) = 0 THEN 'equal' ELSE 'differs' END AS status,
  CASE WHEN in_f AND in_p THEN names END AS differing, fetched_close, payload_close FROM j"""
