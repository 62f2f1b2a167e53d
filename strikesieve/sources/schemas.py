"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from strikesieve.functions.payloads import FIELD_TYPES


@dataclass(frozen=True)
class Source:
    """An input table definition: its column types, required columns and CSV file name."""

    name: str
    types: Mapping[str, str]
    needed: tuple[str, ...]
    csv_name: str

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


def _idea_column_types(*columns: str) -> dict[str, str]:
    return {
        "src_pos": "bigint",
        **dict.fromkeys(columns, "string"),
        "captured_at": "timestamp_ntz",
    }


_SINGLE_OPTION_TYPES = _idea_column_types(
    "symbol",
    "stock_price",
    "expiry",
    "strike_price",
    "premium",
    "iv_rank",
    "earnings_date",
    "notes",
)

VOLUME = Source(
    "unusual_volume",
    {
        "src_pos": "bigint",
        "symbol": "string",
        "price": "double",
        "expiry": "string",
        "strike_price": "double",
        "type": "string",
        "volume": "bigint",
        "multiple": "bigint",
        "sizzle_type": "string",
        "seen_at": "timestamp_ntz",
    },
    needed=("symbol", "price", "volume"),
    csv_name="unusual_volume.csv",
)
# Deduplication key: observations that match on all of these columns are duplicates.
SIGHTING_COLUMNS = tuple(name for name in VOLUME.types if name != "src_pos")

LIQUIDITY = Source(
    "liquidity",
    {
        "symbol": "string",
        "liquidity": "bigint",
        "status": "string",
        "rank": "string",
        "earning_date": "string",
    },
    needed=("symbol",),
    csv_name="liquidity.csv",
)
CREDIT_SPREADS = Source(
    "credit_spreads",
    _idea_column_types(
        "symbol",
        "strategy",
        "type",
        "price",
        "sell_strike",
        "buy_strike",
        "expiry",
        "premium",
        "width",
        "prem_width",
        "iv_rank",
        "earnings_date",
    ),
    needed=("symbol",),
    csv_name="credit_spread.csv",
)
COVERED_CALLS = Source(
    "covered_calls",
    _SINGLE_OPTION_TYPES,
    needed=("symbol",),
    csv_name="covered_calls.csv",
)
SHORT_PUTS = Source(
    "short_puts", _SINGLE_OPTION_TYPES, needed=("symbol",), csv_name="shortput.csv"
)
PAGES = Source(
    "report_pages",
    {
        "page_id": "bigint",
        "run_id": "bigint",
        "report": "string",
        "url": "string",
        "captured_at": "timestamp_ntz",
        "html": "string",
    },
    needed=("page_id", "report", "html"),
    csv_name="report_pages.csv",
)
FILES = Source(
    "run_files",
    {
        "file_id": "bigint",
        "run_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    needed=("file_id", "file_name", "content"),
    csv_name="run_files.csv",
)
CACHE = Source(
    "ticker_cache",
    {"id": "bigint", "symbol": "string", **FIELD_TYPES, "fetched_date": "date"},
    needed=("id", "symbol", *FIELD_TYPES, "fetched_date"),
    csv_name="ticker_cache.csv",
)
FEED = Source(
    "fundamentals_feed",
    {
        "answer_id": "bigint",
        "symbol": "string",
        "answered_at": "timestamp_ntz",
        "payload": "string",
    },
    needed=("answer_id", "symbol", "answered_at", "payload"),
    csv_name="fundamentals_feed.csv",
)
SIGNALS = Source(
    "overbought_oversold",
    {
        "symbol": "string",
        "description": "string",
        "last": "double",
        "net_change": "double",
        "condition": "string",
        "list_date": "date",
    },
    needed=("symbol", "condition"),
    csv_name="overbought_oversold.csv",
)
CLOSES = Source(
    "daily_closes",
    {"quote_id": "bigint", "symbol": "string", "close_date": "date", "close": "double"},
    needed=("quote_id", "symbol", "close_date", "close"),
    csv_name="daily_closes.csv",
)
