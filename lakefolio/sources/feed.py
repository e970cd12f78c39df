"""The exchange market feed: saved raw responses to landing trades and masters.

Each fetch is one row holding the HTTP status and the JSON body
``{"OutBlock_1": [record, ...]}``. Parsing runs on executors with
``from_json``; nothing about a response passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.functions.dates import api_to_iso, ts_literal
from lakefolio.schemas import FEED_RECORD_FIELDS, MARKET_FIELDS

# Placeholder codes a date gets when its chosen response lists no records.
DEFAULT_FALLBACK_CODES = tuple(f"ETF{i:04d}" for i in range(1, 21))

FEED_SOURCE = "krx_api"
FALLBACK_SOURCE = "local_fallback"

BODY_SCHEMA = T.StructType([T.StructField("OutBlock_1", T.ArrayType(T.StructType(
    [T.StructField(f, T.StringType(), True) for f in FEED_RECORD_FIELDS])), True)])

# Landing trades column order.
TRADE_COLUMNS = ["bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", *MARKET_FIELDS,
                 "bas_dd_api", "load_ts", "source_sys"]
MASTER_COLUMNS = ["bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", "list_shrs", "load_ts",
                  "source_sys"]


PARSE_SCHEMA = T.StructType([*BODY_SCHEMA.fields, T.StructField("_corrupt_record", T.StringType(), True)])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Successful responses with their body parsed once: fetch columns plus ``records``.

    A body that is not a JSON object lands in the corrupt-record column and
    the fetch is not usable; the validity test and the parse are one pass.
    """
    ok = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    # Responses are few but large; spreading them over the cores parallelizes the parse.
    ok = ok.repartition(responses.sparkSession.sparkContext.defaultParallelism, "fetch_id")
    j = F.from_json("body", PARSE_SCHEMA, PARSE_OPTIONS)
    parsed = ok.select("fetch_id", "bas_dd_api", "fetched_at", j.alias("j"))
    return parsed.where(F.col("j._corrupt_record").isNull()).select(
        "fetch_id", "bas_dd_api", "fetched_at",
        F.coalesce(F.col("j.OutBlock_1"), F.array().cast(BODY_SCHEMA["OutBlock_1"].dataType))
        .alias("records"))


def chosen_fetches(responses: DataFrame) -> DataFrame:
    """Per feed date, the response to load: status 200 with a JSON body, latest
    ``fetched_at``, ties to the larger ``fetch_id``. Columns: fetch columns + ``records``.

    The choice is a ``max_by`` aggregate with map-side partial aggregation, so
    one parsed response per date and task crosses the shuffle.
    """
    parsed = parsed_responses(responses)
    best = parsed.groupBy("bas_dd_api").agg(F.max_by(
        F.struct("fetch_id", "fetched_at", "records"), F.struct("fetched_at", "fetch_id")).alias("c"))
    return best.select("c.fetch_id", "bas_dd_api", "c.fetched_at", "c.records")


def flatten_records(parsed: DataFrame) -> DataFrame:
    """One row per record, with its 0-based position and lower-cased field names."""
    exploded = parsed.select("fetch_id", "bas_dd_api", "fetched_at",
                             F.posexplode("records").alias("position", "r"))
    return exploded.select(
        "fetch_id", "bas_dd_api", "fetched_at", F.col("position").cast("int").alias("position"),
        *[F.col(f"r.{f}").alias(f.lower()) for f in FEED_RECORD_FIELDS])


def parse_market_feed(responses: DataFrame) -> DataFrame:
    """Every record of every successful response, repeated fetches and codes included."""
    flat = flatten_records(parsed_responses(responses))
    return flat.select("fetch_id", "bas_dd_api", "position", "bas_dd", "isu_cd", "isu_nm",
                       "idx_ind_nm", *MARKET_FIELDS)


def _fallback_rows(chosen: DataFrame, codes: Sequence[str], load_ts: Column,
                   columns: Sequence[str]) -> DataFrame:
    empty = chosen.where(F.coalesce(F.size("records"), F.lit(0)) <= 0)
    rows = empty.select("bas_dd_api", F.explode(F.array(*[F.lit(c) for c in codes])).alias("isu_cd"))
    typed_null = F.lit(None).cast("string")
    out = {
        "bas_dd": api_to_iso("bas_dd_api"), "isu_cd": F.col("isu_cd"),
        "bas_dd_api": F.col("bas_dd_api"), "load_ts": load_ts,
        "source_sys": F.lit(FALLBACK_SOURCE),
    }
    return rows.select(*[(out[c] if c in out else typed_null).alias(c) for c in columns])


def feed_with_fallback(responses: DataFrame, fallback_codes: Sequence[str] = DEFAULT_FALLBACK_CODES,
                       now: _dt.datetime | None = None) -> DataFrame:
    """The placeholder trade rows of dates whose chosen response is empty."""
    return _fallback_rows(chosen_fetches(responses), fallback_codes, _load_ts(now), TRADE_COLUMNS)


def _load_ts(now: _dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else ts_literal(now)


def _trade_struct(r: Column | None, code: Column | None, source: str) -> Column:
    fields = ["isu_cd", "isu_nm", "idx_ind_nm", *MARKET_FIELDS]
    typed_null = F.lit(None).cast("string")
    cols = []
    for f in fields:
        if r is not None:
            cols.append(r[f.upper()].alias(f))
        else:
            cols.append((code if f == "isu_cd" else typed_null).alias(f))
    return F.struct(*cols, F.lit(source).alias("source_sys"))


def daily_trades(responses: DataFrame, fallback_codes: Sequence[str] = DEFAULT_FALLBACK_CODES,
                 now: _dt.datetime | None = None, dates: Sequence[str] | None = None) -> DataFrame:
    """Landing trades: one row per record of each date's chosen response.

    Values stay the strings received; ``bas_dd`` is the feed date written
    ``yyyy-MM-dd``. A date whose chosen response is empty gets one placeholder
    row per fallback code. ``dates`` (``yyyyMMdd``) limits the load to those
    dates. Records and placeholders come from one ``explode`` over the chosen
    responses, so each body is parsed once.
    """
    if dates is not None:
        responses = responses.where(F.col("bas_dd_api").isin(list(dates)))
    load_ts = _load_ts(now)
    chosen = chosen_fetches(responses)
    placeholders = F.array(*[_trade_struct(None, F.lit(c), FALLBACK_SOURCE) for c in fallback_codes])
    rows = F.when(F.size("records") > 0,
                  F.transform("records", lambda r: _trade_struct(r, None, FEED_SOURCE))
                  ).otherwise(placeholders)
    out = chosen.select("bas_dd_api", F.explode(rows).alias("t"))
    return out.select(api_to_iso("bas_dd_api").alias("bas_dd"), "t.isu_cd", "t.isu_nm", "t.idx_ind_nm",
                      *[F.col(f"t.{m}") for m in MARKET_FIELDS], "bas_dd_api",
                      load_ts.alias("load_ts"), "t.source_sys")


def extract_etf_master(responses: DataFrame, master_only: bool = False) -> DataFrame:
    """Master fields of each date's chosen response, first record per code in array order.

    Columns ``bas_dd, bas_dd_api, isu_cd, isu_nm, idx_ind_nm, list_shrs`` as
    received. The first occurrence is a ``min_by`` over the array position, an
    aggregate with partial aggregation rather than a sort.
    """
    if master_only:
        responses = responses.where(F.substring("bas_dd_api", 7, 2) == "01")
    flat = flatten_records(chosen_fetches(responses))
    first = (flat.groupBy("bas_dd_api", "isu_cd")
             .agg(F.min_by(F.struct("isu_nm", "idx_ind_nm", "list_shrs"), F.col("position")).alias("r")))
    return first.select(api_to_iso("bas_dd_api").alias("bas_dd"), "bas_dd_api", "isu_cd",
                        "r.isu_nm", "r.idx_ind_nm", "r.list_shrs")


def monthly_master(responses: DataFrame, fallback_codes: Sequence[str] = DEFAULT_FALLBACK_CODES,
                   now: _dt.datetime | None = None, dates: Sequence[str] | None = None) -> DataFrame:
    """The landing ETF master of every month's first day that has a chosen response.

    Rows of ``extract_etf_master`` stamped with the load time and
    ``source_sys = 'krx_api'``; an empty response gives the fallback codes with
    NULL names instead.
    """
    if dates is not None:
        responses = responses.where(F.col("bas_dd_api").isin(list(dates)))
    load_ts = _load_ts(now)
    first = extract_etf_master(responses, master_only=True)
    records = first.select("bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", "list_shrs",
                           load_ts.alias("load_ts"), F.lit(FEED_SOURCE).alias("source_sys"))
    month_starts = responses.where(F.substring("bas_dd_api", 7, 2) == "01")
    return records.unionByName(_fallback_rows(chosen_fetches(month_starts), fallback_codes, load_ts,
                                              MASTER_COLUMNS))
