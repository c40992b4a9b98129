"""Declared datasets: schema, primary key and storage layout. Data only; the operators are generic.

Every column is nullable, keys included. ``year_column`` names the date whose calendar year
partitions the stored table (``None`` for a single table). ``order`` lists columns of the raw
input that say which of several rows of one key arrived last; they are used for ranking and
never stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    year_column: str | None = None
    start_year: int | None = None
    order: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the stored table: the declared columns, plus ``year`` when partitioned."""
        if self.year_column is None:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField("year", T.IntegerType())])

    @property
    def slice_date(self) -> str | None:
        """First date column of the key, used to pull one calendar year from the source."""
        types = {f.name: f.dataType for f in self.schema.fields}
        for k in self.key:
            if isinstance(types[k], T.DateType):
                return k
        return None


_TYPES = {
    "SMALLINT": T.ShortType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE, ..."`` with the plain types the catalog uses."""
    fields = []
    for item in columns.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[dtype.upper()]))
    return T.StructType(fields)


_D = "DOUBLE"

STOCK_DAILY = DatasetSpec(
    "equities.daily",
    _schema("permno INT, date DATE, ret DOUBLE, retx DOUBLE, prc DOUBLE, vol DOUBLE, "
            "shrout DOUBLE, cfacshr DOUBLE"),
    ("permno", "date"), year_column="date", start_year=1985, order=("batch_no", "row_seq"),
)

DISTRIBUTIONS = DatasetSpec(
    "equities.events",
    _schema("permno INT, date DATE, distcd SMALLINT, divamt DOUBLE, facpr DOUBLE, facshr DOUBLE"),
    ("permno", "date", "distcd"),
)

DELISTINGS = DatasetSpec(
    "equities.delistings",
    _schema("permno INT, dlstdt DATE, dlstcd SMALLINT, dlret DOUBLE, dlprc DOUBLE"),
    ("permno", "dlstdt"),
)

SECURITY_NAMES = DatasetSpec(
    "equities.names",
    _schema("permno INT, namedt DATE, ticker STRING, comnam STRING, exchcd SMALLINT, "
            "shrcd SMALLINT, siccd SMALLINT, ncusip STRING"),
    ("permno", "namedt"),
)

_FUNDA_MEASURES = ("sale cogs xsga ebitda ebit nopi pi ni at lt ceq dltt dlc che rect invt "
                   "oancf ivncf fincf capx csho prcc_f").split()

FUNDAMENTALS_ANNUAL = DatasetSpec(
    "equities.fundamentals_annual",
    _schema("gvkey STRING, datadate DATE, fyear SMALLINT, indfmt STRING, "
            + ", ".join(f"`{m}` {_D}" for m in _FUNDA_MEASURES)),
    ("gvkey", "datadate", "indfmt"),
)

_FUNDQ_MEASURES = "saleq cogsq xsgaq niq atq ltq ceqq oancfq capxq cshoq prccq".split()

FUNDAMENTALS_QUARTERLY = DatasetSpec(
    "equities.fundamentals_quarterly",
    _schema("gvkey STRING, datadate DATE, fyearq SMALLINT, fqtr SMALLINT, indfmt STRING, "
            + ", ".join(f"{m} {_D}" for m in _FUNDQ_MEASURES)),
    ("gvkey", "datadate", "indfmt"), order=("row_seq",),
)

INDEX_SPELLS = DatasetSpec(
    "index_membership.members",
    _schema("permno INT, start DATE, ending DATE"),
    ("permno", "start"),
)

BOND_TRADES = DatasetSpec(
    "fixed_income.trades",
    _schema("cusip_id STRING, trd_exctn_dt DATE, trd_exctn_tm STRING, entrd_vol_qt DOUBLE, "
            "rptd_pr DOUBLE, yld_pt DOUBLE, side STRING, asof_cd STRING, trc_st STRING"),
    ("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr"),
    year_column="trd_exctn_dt", start_year=2002, order=("msg_seq",),
)

BOND_ISSUES = DatasetSpec(
    "fixed_income.issues",
    _schema("issue_id STRING, issuer_id STRING, cusip STRING, offering_date DATE, maturity DATE, "
            "coupon DOUBLE, principal_amt DOUBLE, sic_code STRING, bond_type STRING, "
            "security_level STRING, callable STRING, convertible STRING, rule_144a STRING"),
    ("issue_id",),
)

TREASURIES = DatasetSpec(
    "fixed_income.treasuries",
    _schema("kycrspid STRING, caldt DATE, tdyld DOUBLE, tdprc DOUBLE, tdduratn DOUBLE, "
            "tdaccint DOUBLE, tdbid DOUBLE, tdask DOUBLE, tdmat DATE, tdnomprc DOUBLE"),
    ("kycrspid", "caldt"), year_column="caldt", start_year=1961, order=("row_seq",),
)

OPTION_QUOTES = DatasetSpec(
    "options.daily",
    _schema("secid INT, date DATE, exdate DATE, cp_flag STRING, strike_price DOUBLE, "
            "best_bid DOUBLE, best_offer DOUBLE, volume DOUBLE, open_interest DOUBLE, "
            "impl_volatility DOUBLE, delta DOUBLE, gamma DOUBLE, vega DOUBLE, theta DOUBLE"),
    ("secid", "date", "exdate", "cp_flag", "strike_price"), year_column="date", start_year=1996,
)

SERIES_LATEST = DatasetSpec(
    "series.latest",
    _schema("series_code STRING, date DATE, value DOUBLE, series_name STRING, category STRING, "
            "dataset STRING"),
    ("series_code", "date"), order=("fetched_at",),
)

SERIES_VINTAGES = DatasetSpec(
    "series.vintages",
    _schema("series_code STRING, date DATE, realtime_start DATE, realtime_end DATE, value DOUBLE, "
            "series_name STRING, category STRING, dataset STRING"),
    ("series_code", "date", "realtime_start"), order=("fetched_at",),
)

# Raw table name of each dataset as it lands from the source pulls.
RAW_TABLES: dict[str, DatasetSpec] = {
    "stock_daily": STOCK_DAILY,
    "distributions": DISTRIBUTIONS,
    "delistings": DELISTINGS,
    "security_names": SECURITY_NAMES,
    "index_spells": INDEX_SPELLS,
    "fundamentals_annual": FUNDAMENTALS_ANNUAL,
    "bond_issues": BOND_ISSUES,
    "bond_trades": BOND_TRADES,
    "option_quotes": OPTION_QUOTES,
    "fundamentals_quarterly": FUNDAMENTALS_QUARTERLY,
    "treasury_quotes": TREASURIES,
}

# Layout of the landed API pages, one row per page, all observation fields as sent.
OBSERVATION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("realtime_start", T.StringType()),
    T.StructField("realtime_end", T.StringType()),
])

SERIES_PAGES_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("window_no", T.IntegerType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("observations", T.ArrayType(OBSERVATION)),
])

SERIES_CATALOG_SCHEMA = _schema(
    "series_code STRING, dataset STRING, name STRING, description STRING, frequency STRING, "
    "units STRING, vintage_dates ARRAY<STRING>")

SCHEMA_VERSION = "1.0.0"

# Revision dates per vintage request, as the series API allows.
VINTAGE_WINDOW = 2000
