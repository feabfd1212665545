"""A small synthetic portfolio covering the edge cases that the schemas allow.

It includes period and band boundary values, frequent ties, and dirty or malformed text. Keys are
skewed: one customer, one transaction ID and one campaign each account for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from spendscope import schemas
from spendscope.periods import add_months, closed_month_ends
from tests.builders import update

CUSTOMER_IDS = [-(2**63), -5, 0, *range(2**53, 2**53 + 110), 2**63 - 1]
AMOUNTS = (
    "-200 -50 0 0.01 50 50.01 100 100 100 200 500 1000 1000.01 7300.25 64000".split()
)
# The last two sort differently by code point than by UTF-16 code unit.
LABELS = [
    "Fuel",
    "fuel",
    "Fuel ",
    "",
    " ",
    "nan",
    "Zoo",
    "other",
    "NA",
    "null",
    "Ａ",
    "\U0001f4b3",
]
MERCHANTS = [
    'A "B", C',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "#1",
    "001E05",
    "商店" * 900,
]

FILE_FIELDS = {
    "customer_id": [
        "7",
        "-7",
        "007",
        "+7",
        " 7",
        "7.0",
        "٧",
        str(2**63 - 1),
        str(2**63),
        "7\n",
    ],
    "transaction_date": [
        "2024-02-29",
        "2023-02-29",
        "2024-1-05",
        "0000-01-01",
        "2024-11-12T",
    ],
    "transaction_amount": [
        "1",
        "-1.5",
        "1.25",
        "1.255",
        "1.",
        ".5",
        "1e3",
        "9" * 16,
        "9" * 17,
    ],
    "created_timestamp": [
        "2024-03-10 02:30:00",
        "2024-11-12 23:59:59.000001",
        "2024-11-12 23:59:60",
        "2024-11-12 24:00:00",
        "2024-11-12T10:00:00",
        "2024-11-12 10:00:00.1234567",
        "2024-11-31 10:00:00",
    ],
}


def generate_edge_case_rows(as_of: date, seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six source tables, keyed by table name."""
    generator = _RowGenerator(as_of, random.Random(seed))
    transactions = [generator.transaction() for _ in range(900)]
    contacts = [generator.contact() for _ in range(500)]
    return {
        "card_transactions": transactions + transactions[:25],
        "customer_master": [
            generator.customer(customer_id) for customer_id in CUSTOMER_IDS
        ],
        "marketing_campaigns": contacts + contacts[:25],
        "transaction_updates": generator.log(
            "transaction_id", generator.transaction, 90
        ),
        "customer_updates": generator.log(
            "customer_id", lambda: generator.customer(generator.owner()), 60
        ),
        "transaction_file_lines": [generator.line(line_id) for line_id in range(500)],
    }


class _RowGenerator:
    def __init__(self, as_of: date, rng: random.Random):
        self.as_of = as_of
        self.chance = rng
        ages = [
            -31,
            -30,
            -1,
            0,
            28,
            29,
            30,
            31,
            60,
            61,
            90,
            91,
            92,
            335,
            365,
            366,
            394,
            426,
            427,
        ]
        month_ends = closed_month_ends(as_of, 13)
        self.edge_days = [
            *(as_of - timedelta(days=age) for age in ages),
            *(add_months(as_of, -months) for months in (3, 12, 24)),
            *(
                end + timedelta(days=offset)
                for end in month_ends[::4]
                for offset in (0, 1, -365)
            ),
        ]

    def pick(self, values, hot=None):
        """Return a random value or occasionally null; return ``hot``, if set, 1/3 of the time."""
        if hot is not None and self.chance.random() < 1 / 3:
            return hot
        return None if self.chance.random() < 0.06 else self.chance.choice(values)

    def day(self) -> date | None:
        random_day = self.as_of - timedelta(days=int(self.chance.expovariate(1 / 220)))
        return self.pick([random_day, self.chance.choice(self.edge_days)])

    def owner(self) -> int | None:
        return self.pick([*CUSTOMER_IDS, 404, 405], hot=CUSTOMER_IDS[5])

    def status(self, valid: str) -> str | None:
        return self.pick(
            [valid] * 25 + [valid.lower(), f"{valid} ", f"\t{valid}", "", "NO"]
        )

    def transaction(self) -> dict:
        day = self.day()
        created_at = datetime.combine(day or self.as_of, time(23, 59, 59, 999999))
        return {
            "transaction_id": self.pick(
                [f"T{self.chance.randrange(500)}"] * 30 + [""], hot="hot"
            ),
            "card_number_hash": self.pick(LABELS),
            "customer_id": self.owner(),
            "transaction_date": day,
            "transaction_amount": self.pick([*AMOUNTS, None]),
            "merchant_category": self.pick(LABELS),
            "merchant_name": self.pick(MERCHANTS + LABELS),
            "transaction_type": self.pick(["PURCHASE", "REFUND"]),
            "authorization_code": self.pick(["001E05", "000000"]),
            "country_code": self.pick(["NA", ""]),
            "city": self.pick(LABELS),
            "created_timestamp": self.pick(
                [created_at + timedelta(days=n) for n in (0, 0, 1, 45)]
            ),
            "transaction_status": self.status("APPROVED"),
        }

    def customer(self, customer_id: int | None) -> dict:
        return {
            "customer_id": customer_id,
            "customer_since_date": self.pick(
                [self.day(), date(1969, 12, 31), date(2020, 2, 29)]
            ),
            "customer_segment": self.pick(LABELS, hot="Fleet"),
            "annual_income": self.pick(["0", "52000.50"]),
            "credit_limit": self.pick(["0", "-100", "100", "3044", "12176", "50000"]),
            "age_group": self.pick(LABELS),
            "employment_status": self.pick(LABELS[:4]),
            "geographic_region": self.pick(LABELS[2:8]),
            "primary_card_type": self.pick(LABELS[3:6]),
            "digital_engagement_score": self.pick(
                [0.0, 55.5, float("nan"), float("inf")]
            ),
            "status": (
                "ACTIVE" if customer_id == CUSTOMER_IDS[5] else self.status("ACTIVE")
            ),
        }

    def contact(self) -> dict:
        return {
            "campaign_id": self.pick(range(8), hot=99),
            "customer_id": self.owner(),
            "campaign_name": self.pick(["Spring", "Spring", ""]),
            "campaign_type": self.pick(LABELS[1:4]),
            "start_date": self.day(),
            "end_date": self.day(),
            "channel": self.pick(["Email", "Email", "Email ", ""]),
            "response_flag": self.pick([0, 0, 1, 1, 2]),
            "conversion_flag": self.pick([0, 0, 0, 1, -1]),
            "campaign_cost": self.pick(["0", "80", "125.55", None]),
            "revenue_generated": self.pick(AMOUNTS),
        }

    def log(self, key: str, make_row, num_rows: int) -> list[dict]:
        rows = [
            row for row in (make_row() for _ in range(num_rows)) if row[key] is not None
        ]
        kinds = self.chance.choices(
            ["UPSERT", "DELETE", "delete"], [6, 2, 1], k=len(rows)
        )
        entries = [
            update(position, {key: row[key]} if kind == "DELETE" else row, kind)
            for position, (row, kind) in enumerate(zip(rows, kinds), -10)
        ]
        return self.chance.sample(entries, len(entries)) + entries[:5]

    def line(self, line_id: int) -> dict:
        fields = []
        for column in schemas.CARD_TRANSACTIONS.columns:
            values = FILE_FIELDS.get(column, MERCHANTS + LABELS)
            value = (
                self.chance.choice([*values, ""])
                if self.chance.random() < 0.4
                else values[0]
            )
            should_quote = '"' in value or "," in value or self.chance.random() < 0.2
            fields.append(
                '"' + value.replace('"', '""') + '"' if should_quote else value
            )
        text = ",".join(fields)
        pos = self.chance.randrange(len(text))
        malformed = [
            "",
            "transaction_id,x",
            text[:pos],
            f"{text},",
            f'{text[:pos]}"{text[pos:]}',
        ]
        return {
            "line_id": line_id,
            "file_name": f"day-{line_id % 3}.csv",
            "line_text": (
                self.chance.choice(malformed) if self.chance.random() < 0.3 else text
            ),
        }
