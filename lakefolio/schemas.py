"""Declared schemas and table specs. Schemas are declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw market-feed record fields, upper case as the exchange feed sends them.
FEED_RECORD_FIELDS = [
    "BAS_DD", "ISU_CD", "ISU_NM", "TDD_CLSPRC", "CMPPREVDD_PRC", "FLUC_RT", "NAV",
    "TDD_OPNPRC", "TDD_HGPRC", "TDD_LWPRC", "ACC_TRDVOL", "ACC_TRDVAL", "MKTCAP",
    "INVSTASST_NETASST_TOTAMT", "LIST_SHRS", "IDX_IND_NM", "OBJ_STKPRC_IDX",
    "CMPPREVDD_IDX", "FLUC_RT_IDX",
]

# The fifteen numeric market fields, in landing order.
MARKET_FIELDS = [
    "tdd_clsprc", "cmpprevdd_prc", "fluc_rt", "nav", "tdd_opnprc", "tdd_hgprc",
    "tdd_lwprc", "acc_trdvol", "acc_trdval", "mktcap", "invstasst_netasst_totamt",
    "list_shrs", "obj_stkprc_idx", "cmpprevdd_idx", "fluc_rt_idx",
]

CUSTOMER_MASTER = struct(
    ("bas_dd", S), ("customer_id", S), ("birth_year", I), ("risk_profile_level", I),
    ("risk_profile_name", S), ("join_date", DT), ("customer_grade", S), ("load_ts", TS),
    ("source_sys", S))

CUSTOMER_CASH = struct(
    ("customer_id", S), ("bas_dd", S), ("load_ts", TS), ("source_sys", S), ("cash_amt", L))

CUSTOMER_HOLDINGS = struct(
    ("customer_id", S), ("bas_dd", S), ("load_ts", TS), ("source_sys", S),
    ("etf_code", S), ("qty", I))

ETF_MASTER = struct(
    ("bas_dd", S), ("isu_cd", S), ("isu_nm", S), ("idx_ind_nm", S), ("list_shrs", S),
    ("load_ts", TS), ("source_sys", S))

ETF_TRADES = struct(
    ("bas_dd", S), ("isu_cd", S), ("isu_nm", S), ("idx_ind_nm", S),
    *[(f, S) for f in MARKET_FIELDS],
    ("bas_dd_api", S), ("load_ts", TS), ("source_sys", S))

FEED_RESPONSES = struct(
    ("fetch_id", L), ("bas_dd_api", S), ("fetched_at", TS), ("http_status", I), ("body", S))

PROSPECTUS_PAGES = struct(
    ("source_path", S), ("source_file", S), ("page_num", L), ("text", S), ("extracted_at", TS))

SEARCH_QUESTIONS = struct(
    ("question_id", L), ("asked_at", TS), ("customer_id", S), ("lang", S), ("question", S))

JOB_RUN_LOG = struct(
    ("run_id", L), ("job_run_id", L), ("job_name", S), ("task_name", S), ("table_name", S),
    ("bas_dd", S), ("started_at", TS), ("ended_at", TS), ("status", S), ("rows_read", L),
    ("rows_written", L), ("error_message", S))

# The five landing tables the medallion pipeline reads, by name.
LANDING_SCHEMAS: dict[str, T.StructType] = {
    "customer_master": CUSTOMER_MASTER,
    "customer_cash_portfolio": CUSTOMER_CASH,
    "customer_etf_portfolio": CUSTOMER_HOLDINGS,
    "etf_master": ETF_MASTER,
    "etf_trades": ETF_TRADES,
}

EMBEDDINGS = T.StructType([T.StructField("vec_id", L, True),
                           T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
                           T.StructField("label", I, True)])

# Raw inputs that feed the landing tables and the document side.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "etf_feed_responses": FEED_RESPONSES,
    "prospectus_pages": PROSPECTUS_PAGES,
    "search_questions": SEARCH_QUESTIONS,
    "job_run_log": JOB_RUN_LOG,
    "embeddings": EMBEDDINGS,
}


@dataclass(frozen=True)
class TableSpec:
    """How one landing table becomes a silver table.

    ``casts`` maps a column to its silver type name or to ``"number"`` for the
    guarded string-to-double parse; ``renames`` and ``drops`` finish the layout.
    ``silver_order`` is the silver column order before the audit columns.
    """
    name: str
    keys: tuple[str, ...]
    casts: dict[str, str]
    silver_order: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    order_col: str = "load_ts"


TABLE_SPECS: dict[str, TableSpec] = {
    "customer_cash_portfolio": TableSpec(
        "customer_cash_portfolio", ("customer_id", "bas_dd"), {"cash_amt": "double"},
        ("customer_id", "bas_dd", "load_ts", "source_sys", "cash_amt")),
    "customer_etf_portfolio": TableSpec(
        "customer_etf_portfolio", ("customer_id", "bas_dd", "etf_code"), {"qty": "double"},
        ("customer_id", "bas_dd", "load_ts", "source_sys", "etf_code", "qty")),
    "customer_master": TableSpec(
        "customer_master", ("customer_id", "bas_dd"), {"join_date": "date_text"},
        ("bas_dd", "customer_id", "birth_year", "risk_profile_level", "risk_profile_name",
         "join_date", "customer_grade", "load_ts", "source_sys")),
    "etf_master": TableSpec(
        "etf_master", ("isu_cd", "bas_dd"), {"list_shrs": "number"},
        ("bas_dd", "isu_cd", "isu_nm", "idx_ind_nm", "list_shrs", "load_ts", "source_sys")),
    "etf_trades": TableSpec(
        "etf_trades", ("isu_cd", "bas_dd"), {f: "number" for f in MARKET_FIELDS},
        ("bas_dd", "isu_cd", "isu_nm", "tdd_clsprc", "cmpprevdd_prc", "fluc_rt", "nav",
         "tdd_opnprc", "tdd_hgprc", "tdd_lwprc", "acc_trdvol", "acc_trdval", "mktcap",
         "invstast_netast_totamt", "list_shrs", "idx_ind_nm", "obj_stkprc_idx",
         "cmpprevdd_idx", "fluc_rt_idx", "bas_dd_api"),
        renames={"invstasst_netasst_totamt": "invstast_netast_totamt"}),
}

AUDIT_COLUMNS = ("_ingestion_ts", "_bronze_source")
