"""Per-report configuration: sources, cleaning rules and target tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikesieve.functions.text import (
    ColumnParser,
    ColumnOrName,
    is_unreadable,
    money,
    percent,
)
from strikesieve.functions.times import expiry_to_utc
from strikesieve.plans.expiries import respelt_instant
from strikesieve.sources import schemas
from strikesieve.sources.schemas import Source

# Constant columns added to published option ideas.
PUBLISH_DEFAULTS = {
    "comment": " ",
    "on_date": " ",
    "is_active": True,
    "is_featured": True,
}
# Lineage columns of a raw row, excluded from published output.
METADATA_COLUMNS = ("src_pos", "captured_at")


@dataclass(frozen=True, eq=False, kw_only=True)
class CleaningSpec:
    """Rules for cleaning a raw report: string columns to parse, columns to rename and constants to set."""

    readers: Mapping[str, ColumnParser]
    renames: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)

    @property
    def needed(self) -> tuple[str, ...]:
        return ("symbol", *self.readers)

    @property
    def respells_expiries(self) -> bool:
        return self.readers.get("expiry") is respelt_instant

    def with_any_date_spelling(self, enabled: bool = True) -> Self:
        """Return a spec that parses expiries like `infer_timestamps`, if `enabled`. For report tables and snapshots."""
        if not enabled or "expiry" not in self.readers:
            return self
        return replace(self, readers={**self.readers, "expiry": respelt_instant})

    def problem(self, get_column: Callable[[str], ColumnOrName] = str) -> Column:
        """Why a row can't be published, such as `unreadable price`; null if it can."""
        return F.coalesce(
            *(
                F.when(is_unreadable(get_column(name), parser), f"unreadable {name}")
                for name, parser in self.readers.items()
            )
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class ReportSpec(CleaningSpec):
    """Configuration for a captured report: its input table, HTML table ID and target table."""

    source: Source
    table_id: str
    target: str
    price_column: str

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def columns(self) -> list[str]:
        return [name for name in self.source.types if name not in METADATA_COLUMNS]


CREDIT_SPREADS = ReportSpec(
    source=schemas.CREDIT_SPREADS,
    table_id="CreditSpreadFile",
    target="investing_credit_spread",
    price_column="price",
    readers={"price": money, "iv_rank": percent},
    renames={"iv_rank": "rank"},
)
SHORT_PUTS = ReportSpec(
    source=schemas.SHORT_PUTS,
    table_id="shortPuts",
    target="investing_shortput",
    price_column="stock_price",
    readers={"stock_price": money, "expiry": expiry_to_utc},
    constants=PUBLISH_DEFAULTS,
)
COVERED_CALLS = ReportSpec(
    source=schemas.COVERED_CALLS,
    table_id="coveredCalls",
    target="investing_covered_calls",
    price_column="stock_price",
    readers={"stock_price": money, "expiry": expiry_to_utc},
    constants={**PUBLISH_DEFAULTS, "comment": "comment"},
)
REPORTS = (CREDIT_SPREADS, SHORT_PUTS, COVERED_CALLS)

# Applies to any report with symbol and expiry columns. Prices stay strings.
GENERIC_CLEANING = CleaningSpec(
    readers={"expiry": expiry_to_utc}, constants=PUBLISH_DEFAULTS
)
