"""Generate small edge-case input tables. All data, including corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_inputs

MISSING_VALUES = [None, "", " ", "n/a", " N/A ", "NA", "null", "None"]
EDGE_CASE_NUMBERS = [
    *[
        "0",
        "-0",
        "-3",
        "+4",
        " 7 ",
        "2.5",
        "-2.5",
        "3.",
        ".5",
        "1e1",
        "5E-04",
        "007",
        "12.49",
    ],
    *[
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "\t5",
        "5\n",
        "١٢",
        "１２",
    ],
    *[
        "1,5",
        "1.2.3",
        "-",
        ".",
        "e5",
        "1e",
        "--1",
        "12 seats",
        "42%",
        "$5",
        "none",
        "10000.4",
    ],
]
INT_BOUNDARY_VALUES = [
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483648.5",
    "99999999999",
]
EDGE_CASE_AMOUNTS = [
    "$1,204.50",
    "USD 80.00",
    "-$9.99",
    "100-200",
    "tbd",
    "1.204.50",
    "200",
    "800",
    "2000",
]
EDGE_CASE_DATES = [
    *["2024-02-29", "2023-02-29", "29/02/2020", "31/04/2024", "12/31/2023", "1/2/2024"],
    *[
        "2024-03",
        "2024",
        "20240301",
        "2024-03-01T10:00:00",
        "2024-03-01 24:00:00",
        "never",
    ],
    *[
        "2024-03-01 23:59:60",
        "2024-03-01 10:00",
        "2024-03-01\n",
        "0000-00-00",
        "0000-01-01",
    ],
    *["2022-06-15 23:59:59", " 2024-11-30 ", "2024-13-01", "+2024-03-01", "2024-3-01"],
]
EDGE_CASE_LABELS = [
    "past  due",
    "o'neil-PLAN",
    "ÉLAN",
    "\tTab",
    "青嶺国",
    "\U0001f600",
    "～",
    "Null",
]
EDGE_CASE_REASONS = [
    'said "no", twice\r\nthen left \\',
    "price",
    "Price",
    "é",
    "é",
    "x" * 20_000,
]
LABELS = {
    "plan_tier": ["Starter", "Growth", "Business", "Pilot"],
    "industry": ["Software", "Food, Drink"],
    "country": ["Öskerund", "Norvalia"],
    "region": ["Europe", "EMEA", "North America"],
    "company_size": ["1-50", "1000+", "unknown"],
    "billing_cycle": ["Annual", "Monthly"],
    "acquisition_channel": ["Self Serve", "Reseller", "Webinars"],
}
# Two years of months; the raw monthly table has no rows for April 2024.
MONTHS = [date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)]
MISSING_MONTH = date(2024, 4, 1)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoil(self, value, edge_cases: list):
        if self.chance(0.07):
            return self.random.choice(MISSING_VALUES)
        return (
            self.random.choice(edge_cases)
            if self.chance(0.12)
            else value and str(value)
        )

    def day(self, day: date | None):
        date_format = self.random.choice(
            ["%Y-%m-%d", "%Y-%m-%d", "%d/%m/%Y", "%Y-%m-%d 08:30:00"]
        )
        return self.spoil(day and day.strftime(date_format), EDGE_CASE_DATES)

    def number(self, low: int, high: int, edge_cases: list = EDGE_CASE_NUMBERS):
        return self.spoil(str(self.random.randint(low, high)), edge_cases)

    def account(self, account_number: int):
        return self.spoil(
            f"A-{account_number}",
            [f" A-{account_number} ", f"a-{account_number}", f"A-{account_number} "],
        )

    def customer(
        self, account_number: int, first_month_index: int, last_month_index: int
    ) -> dict:
        has_churned = last_month_index < len(MONTHS) - 1
        labels = {name: self.random.choice(options) for name, options in LABELS.items()}
        labels["status"] = "Churned" if has_churned else "Active"
        return {
            "customer_id": self.account(account_number),
            "signup_date": self.day(
                MONTHS[first_month_index] + timedelta(self.random.randrange(28))
            ),
            **{
                name: self.spoil(
                    label, [label.upper(), f" {label.lower()} "] * 4 + EDGE_CASE_LABELS
                )
                for name, label in labels.items()
            },
            "seats": self.number(
                0, 9, EDGE_CASE_NUMBERS + INT_BOUNDARY_VALUES + ["10000", "10001"]
            ),
            "discount_pct": self.number(0, 3),
            "mrr_at_signup": self.number(
                50, 2500, EDGE_CASE_AMOUNTS + EDGE_CASE_NUMBERS
            ),
            "churn_date": self.day(
                MONTHS[last_month_index + 1] if has_churned else None
            ),
            "churn_reason": self.spoil(
                self.random.choice(EDGE_CASE_REASONS) if has_churned else None,
                EDGE_CASE_LABELS,
            ),
            "tenure_months": self.spoil(
                last_month_index - first_month_index + 1,
                EDGE_CASE_NUMBERS + INT_BOUNDARY_VALUES,
            ),
            "nps_score": self.number(0, 10),
            "last_login_date": self.day(MONTHS[last_month_index]),
            "seats_current": self.number(0, 9),
            "_source": self.random.choice(["crm", "billing"]),
        }

    def month(self, account_number: int, month: date, tenure: int) -> dict:
        adoption_rate = self.random.choice(
            ["0.1", "0.3", "0.45", "0.6", "1", "30", "45.0", "101", "250"]
        )
        return {
            "customer_id": self.account(account_number),
            "month_start": self.day(month + timedelta(14 * self.chance(0.1))),
            "month_number": self.spoil(month.month, EDGE_CASE_NUMBERS),
            "year": self.spoil(month.year, EDGE_CASE_NUMBERS),
            "tenure_month": self.spoil(
                str(tenure), EDGE_CASE_NUMBERS + INT_BOUNDARY_VALUES
            ),
            "mrr": self.spoil(
                self.random.randint(-500, 90_000) / 100,
                EDGE_CASE_AMOUNTS + EDGE_CASE_NUMBERS,
            ),
            "seats": self.number(1, 3),
            "active_users": self.number(0, 3, EDGE_CASE_NUMBERS + INT_BOUNDARY_VALUES),
            "adoption_rate": self.spoil(adoption_rate, EDGE_CASE_NUMBERS),
            "support_tickets": self.number(0, 2),
            "nps_score": self.number(0, 10),
            "is_active": self.number(0, 1),
        }

    def event(self, event_id: int) -> dict:
        def maybe_null(value):
            return None if self.chance(0.1) else value

        account_number = 0 if self.chance(0.4) else self.random.randrange(12)
        day_offset = self.random.randrange(730 - 40 * account_number)
        event_ts = datetime(2023, 1, 1) + timedelta(
            day_offset, hours=self.random.choice([0, 23.99])
        )
        return {
            "event_id": event_id,
            "customer_id": maybe_null(
                self.random.choice([f"A-{account_number}"] * 20 + ["", "A-1 ", "a-2"])
            ),
            "event_ts": maybe_null(event_ts),
            "received_ts": event_ts + timedelta(self.random.randrange(60)),
            "event_type": self.random.choice(
                ["login"] * 4 + ["charge", "ticket", "survey", "Login"]
            ),
            "user_id": maybe_null(self.random.randrange(5)),
            "amount": maybe_null(Decimal(self.random.randint(-5000, 90_000)) / 100),
            "seats": maybe_null(self.random.randrange(4)),
            "score": maybe_null(self.random.randrange(11)),
        }

    def order(self, order_key: int) -> dict:
        year = self.random.choice([1995, 1996, 1997, 1999, 2000, None])
        return {
            "o_orderkey": order_key,
            "o_custkey": self.random.choice([None, *range(30)]),
            "o_totalprice": self.random.choice(
                [None, float("nan"), float("-inf"), -5.0, 0.0, 9.5, 120.0]
            ),
            "o_orderdate": year and datetime(year, 12, 31, 23, 59),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def feed(self, rows: list[dict]) -> list[dict]:
        export_times = [
            datetime(2025, 1, day, hour) for day in (2, 3) for hour in (0, 23)
        ]
        return [
            {
                "update_id": update_id,
                "exported_at": self.random.choice(export_times),
                **row,
            }
            for update_id, row in enumerate(rows, -5)
        ]


def generate_edge_case_tables(
    seed: int = 7, num_accounts: int = 90
) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    rng = generator.random
    customer_rows, monthly_rows = [], []
    for account_number in range(num_accounts):
        first_month_index = rng.randrange(len(MONTHS))
        last_month_index = min(first_month_index + rng.randrange(30), len(MONTHS) - 1)
        customer_rows += [
            generator.customer(account_number, first_month_index, last_month_index)
            for _ in range(rng.choice([0, 1, 1, 2, 4]))
        ]
        for index in range(first_month_index, last_month_index + 1):
            num_versions = (
                0
                if MONTHS[index] == MISSING_MONTH
                else rng.choice([0, 1, 1, 1, 1, 2, 3])
            )
            monthly_rows += [
                generator.month(
                    account_number, MONTHS[index], index - first_month_index
                )
                for _ in range(num_versions)
            ]

    updated_accounts = [
        rng.randrange(num_accounts - 25, num_accounts + 5) for _ in range(80)
    ]
    updated_months = [MISSING_MONTH, MONTHS[-1], date(2025, 1, 1)]
    tables = {
        "customers_raw": customer_rows,
        "customer_monthly_raw": monthly_rows,
        "customer_updates": generator.feed(
            [generator.customer(n, 20, rng.choice([22, 23])) for n in updated_accounts]
        ),
        "monthly_updates": generator.feed(
            [
                generator.month(n, rng.choice(updated_months), 3)
                for n in updated_accounts * 2
            ]
        ),
        "account_events": [generator.event(event_id) for event_id in range(900)],
    }
    orders = [generator.order(order_key) for order_key in range(120)]
    return {name: generator.redelivered(rows) for name, rows in tables.items()} | {
        "orders": orders
    }


def write_edge_case_inputs(folder: Path, seed: int = 7) -> str:
    return write_inputs(folder, **generate_edge_case_tables(seed))
