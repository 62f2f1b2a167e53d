"""Small synthetic input tables that consist mostly of edge cases.

The data is skewed, with one symbol in a third of the rows. Timestamps have ties and fall into New York's DST gap,
IDs span the full 64-bit range, values lie on every threshold, and every nullable column contains nulls.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strikesieve.plans.specs import REPORTS
from strikesieve.sources import schemas

SOURCES = [
    value for value in vars(schemas).values() if isinstance(value, schemas.Source)
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SYMBOLS = [
    "NA",
    "NULL",
    "",
    "AB.B",
    "AB/B",
    "ab-b",
    " AB.B",
    "É",
    *(f"S{i}" for i in range(14)),
]
_DAYS = [
    date(2025, 2, 26),
    date(2025, 2, 28),
    *(date(2025, 3, day) for day in (2, 3, 7, 9, 10, 14, 17, 21, 27, 28)),
]
_SECONDS = [
    0,
    0.000001,
    7200,
    9000,
    9000.5,
    10800,
    10800.000001,
    12600,
    12659,
    79200,
    86399.999999,
]


def to_arrow_table(source: schemas.Source, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in source.types.items()}),
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for source in SOURCES:
        pq.write_table(
            to_arrow_table(source, tables.get(source.name, [])),
            output_dir / f"{source.name}.parquet",
        )
    return str(output_dir)


class _RowGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def usually(self, value, *edge_cases):
        return value if self.random() < 0.9 else self.choice([None, *edge_cases])

    def positions(self, count: int) -> list[int]:
        dense = self.sample(range(-70_000, 70_000, 7), count // 2)
        sparse = [
            self.randrange(-(2**63), 2**63) for _ in range(count - len(dense) - 2)
        ]
        return [*dense, *sparse, -(2**63), 2**63 - 1]

    def symbol(self) -> str:
        return "HOT" if self.random() < 1 / 3 else self.choice(_SYMBOLS)

    def moment(self) -> datetime:
        return datetime.combine(self.choice(_DAYS), datetime.min.time()) + timedelta(
            seconds=self.choice(_SECONDS)
        )

    def date_text(self) -> str | None:
        day = self.choice(_DAYS[::2]) + timedelta(days=self.one_of(0, 0, 4, 5))
        formatted = self.one_of(
            f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}", f" {day} "
        )
        return self.usually(
            formatted,
            "2/30/2025",
            "2025-3-7",
            "3/7/25",
            "",
            "3/7/2025 AM",
            "10/10/1582",
            "9999-12-01",
        )

    def money(self, *amounts: float) -> str | None:
        amount = self.choice(amounts)
        formatted = self.one_of(f"${amount:,.3f}", f" {amount} ", f"+{amount}$")
        return self.usually(
            formatted, "(5.00)", "--", "1e3", "$", "-$5.00", "0", ".5", "5.", "NaN", ""
        )

    def percent(self) -> str | None:
        return self.usually(
            self.one_of("9%", "10%", "11.0%", "11.01%", "30", "60%"), "%", ">99%", "-1%"
        )

    def earnings(self) -> str | None:
        return self.usually(
            f"{self.one_of('AM', '--', '13/1/2025')} {self.date_text()} (3)", "TBD", ""
        )

    def idea(self) -> dict:
        strikes = (19.9, 20, 20.3, 21, 25)
        return {
            "symbol": self.usually(self.symbol()),
            "strategy": self.usually(
                self.one_of("Bullish", "Bearish"), "BULLISH", " bearish", "Neutral"
            ),
            "type": self.usually(self.one_of("Put", "Call"), "CALL", "put", "Put "),
            "price": self.money(19.5, 20, 22, 1234.5),
            "stock_price": self.money(19.5, 20, 22, 1234.5),
            "sell_strike": self.money(*strikes),
            "buy_strike": self.money(*strikes),
            "strike_price": self.money(*strikes),
            "expiry": self.date_text(),
            "premium": self.money(0.1, 0.3, 0.4, 0.505, 1, 3.5),
            "width": self.money(0.1, 0.305, 1, 1.006, 5),
            "prem_width": self.percent(),
            "iv_rank": self.percent(),
            "earnings_date": self.earnings(),
            "notes": self.one_of(
                None, "", " ", 'a,"b"\\', "x\r\ny\n", "NA", "📉" * 300
            ),
            "captured_at": self.moment(),
        }

    def sighting(self) -> dict:
        return {
            "symbol": self.usually(self.symbol(), "UNLISTED", "s1", "--"),
            "price": self.usually(
                self.one_of(14.99, 15.0, 20.0, 20.3, 21.5, 25.0),
                nan,
                inf,
                0.0,
                -1.0,
                0.2,
                100.0,
                2030.0,
            ),
            "expiry": self.date_text(),
            "strike_price": self.usually(
                self.one_of(19.9, 20.0, 20.3, 21.0, 25.0), nan, inf, -5.0, 0.0
            ),
            "type": self.usually(self.one_of("Put", "Call"), "PUT", "call", "Other"),
            "volume": self.usually(
                self.one_of(500, 1000, 1001, 2500, 60_000), 0, -1, 2**40
            ),
            "multiple": self.usually(self.randint(1, 3)),
            "sizzle_type": self.usually("Calls"),
            "seen_at": self.moment(),
        }

    def listing(self) -> dict:
        return {
            "symbol": self.usually(self.choice(_SYMBOLS), "-"),
            "liquidity": self.usually(self.one_of(1, 2)),
            "status": self.usually("Liquid"),
            "rank": self.percent(),
            "earning_date": self.earnings(),
        }

    def fundamentals(self, *edge_cases) -> dict:
        return {
            "overallRisk": self.usually(self.randint(1, 3)),
            "sharesShort": self.usually(self.randint(0, 10**10)),
            "enterpriseToEbitda": self.usually(
                self.one_of(-1.0, 5.0, 5.001, 9.0), *edge_cases
            ),
            "ebitda": self.usually(
                self.one_of(-5.0, 0.0, 5.0, 5.0, 7.0, 7e9), *edge_cases
            ),
            "quickRatio": self.usually(self.one_of(0.5, 1.0), *edge_cases),
            "currentRatio": self.usually(2.0, *edge_cases),
            "revenueGrowth": self.usually(self.one_of(-0.1, 0.0, 0.3), *edge_cases),
            "industry": self.usually(self.one_of("Café", "café", "Grain"), ""),
        }

    def payload(self) -> str | None:
        text = json.dumps(
            self.fundamentals("5", True, [1], {"ebitda": 1}),
            indent=self.one_of(None, 1),
        )
        return self.usually(
            text,
            "{}",
            "",
            "[]",
            "null",
            text[:-1],
            f"[{text}]",
            "busy",
            '{"EBITDA": 1, "": 2}',
        )

    def raw_table(self, columns: list[str], make_row) -> tuple[list[str], list[list]]:
        headers = self.sample(columns, len(columns))
        records = [
            [row[name] for name in headers]
            for row in (make_row() for _ in range(self.one_of(0, 1, 2, 3, 6)))
        ]
        return (
            self.usually(headers, headers[1:], [*headers, headers[0]]) or headers,
            records,
        )

    def page(self, report) -> dict:
        headers, records = self.raw_table(report.columns, self.idea)
        head = "".join(f"<th>{name.replace('_', ' ').title()}</th>" for name in headers)
        body = "".join(
            "<tr>" + "".join(f"<td>{value or ''}</td>" for value in record) + "</tr>"
            for record in records
        )
        foot = self.one_of("", '<tfoot><tr><td colspan="20">End</td></tr></tfoot>')
        html = f'<table id="{report.table_id}"><thead><tr>{head}</tr></thead><tbody>{body}</tbody>{foot}</table>'
        return {
            "run_id": self.randrange(14),
            "report": self.usually(report.table_id) or "other",
            "url": f"list/{self.randrange(4)}/{report.name}",
            "captured_at": self.moment(),
            "html": self.usually(
                self.one_of(html, f"<!-- -->{html}"),
                "Sign in",
                html.replace("thead", "tbody"),
            ),
        }

    def file(self) -> dict:
        source, make_row = self.one_of(
            (schemas.VOLUME, self.sighting),
            (schemas.LIQUIDITY, self.listing),
            (schemas.CREDIT_SPREADS, self.idea),
        )
        columns = [
            name
            for name in source.types
            if name not in ("src_pos", "seen_at", "captured_at")
        ]
        headers, records = self.raw_table(
            columns, lambda: {**make_row(), "symbol": self.one_of("HOT", "NA", None)}
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=self.one_of("\n", "\r\n", "\n\n")).writerows(
            [headers, *records]
        )
        content = buffer.getvalue()
        content = self.usually(
            content, "", content + '"cut', chr(0xFEFF) + content, content + "short"
        )
        return {
            "run_id": self.randrange(2, 16),
            "file_name": source.csv_name,
            "content": content,
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)

    def add_duplicates_and_ids(id_column: str, rows: list[dict]) -> list[dict]:
        rows += gen.sample(rows, len(rows) // 10)
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, gen.positions(len(rows)))
        ]

    def make_cache_row(symbol: str) -> dict:
        fields = {key.lower(): value for key, value in gen.fundamentals(nan).items()}
        return {
            "symbol": symbol,
            **fields,
            "fetched_date": gen.choice(_DAYS) + timedelta(days=gen.one_of(-1, 0, 1)),
        }

    cache = [make_cache_row(gen.symbol()) for _ in range(40)]
    cache.append(
        {**make_cache_row("HOT"), "ebitda": 1.0, "fetched_date": date(2025, 4, 1)}
    )
    responses = [(gen.symbol(), gen.moment()) for _ in range(300)]
    responses += [(symbol, datetime(2025, 3, 28, 23)) for symbol in _SYMBOLS[:-3] * 2]
    feed = add_duplicates_and_ids(
        "answer_id",
        [
            {"symbol": s, "answered_at": ts, "payload": gen.payload()}
            for s, ts in responses
        ],
    )
    conditions = ("overbought", "oversold", " Oversold ", "neutral", None)
    return {
        "unusual_volume": add_duplicates_and_ids(
            "src_pos", [gen.sighting() for _ in range(900)]
        ),
        "liquidity": [gen.listing() for _ in range(40)]
        + [{**gen.listing(), "symbol": "HOT"}] * 2,
        **{
            report.name: add_duplicates_and_ids(
                "src_pos", [gen.idea() for _ in range(120)]
            )
            for report in REPORTS
        },
        "report_pages": add_duplicates_and_ids(
            "page_id", [gen.page(report) for report in REPORTS * 14]
        ),
        "run_files": add_duplicates_and_ids("file_id", [gen.file() for _ in range(80)]),
        "ticker_cache": [
            {**row, "id": row_id}
            for row, row_id in zip(cache, gen.sample(range(-50, 500), len(cache)))
        ],
        "fundamentals_feed": feed + gen.sample(feed, 30),
        "overbought_oversold": [
            {
                "symbol": gen.usually(gen.symbol()),
                "condition": gen.choice(conditions),
                "list_date": gen.choice(_DAYS),
            }
            for _ in range(150)
        ],
        "daily_closes": add_duplicates_and_ids(
            "quote_id",
            [
                {
                    "symbol": gen.usually(gen.symbol()),
                    "close_date": date(2025, 2, 10) + timedelta(days=gen.randrange(50)),
                    "close": gen.one_of(
                        14.5, 15.0, 20.25, 22.0, 25.0, 31.5, 0.0, nan, None
                    ),
                }
                for _ in range(900)
            ],
        ),
    }
