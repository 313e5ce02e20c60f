"""Generate small source tables with edge cases: ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed timestamps and CSV records.
Each value is drawn from a small pool so that edge-case combinations actually occur.
"""

import datetime
import random
from decimal import Decimal

from tillhouse.schemas import CUSTOMERS, ORDERS, PAYMENTS, Dataset

# Daylight saving time began in São Paulo on this date, skipping from 00:00 to 01:00.
DST_TRANSITION_DATE = datetime.datetime(2017, 10, 15)

_DAY_OFFSETS = (
    -420,
    -365,
    -182,
    -181,
    -91,
    -90,
    -89,
    -56,
    -31,
    -30,
    -29,
    -7,
    -6,
    -1,
    0,
    1,
    7,
    14,
    30,
    90,
    91,
    125,
)
_SECOND_OFFSETS = (0, 1, 1_800, 1_801, 3_600, 3_601, 5_400, 86_399)
_INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2017-02-30",
    "2017-10-15T00:30:00",
    "2017-10-15 24:00",
    "0000-01-01",
    "2017",
    "17-10-15",
)
_STATUSES = (
    *["delivered"] * 12,
    "created",
    "created",
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "",
    None,
)
_CITIES = (
    *("São Tomé", "sao  tome ", "SA\N{COMBINING TILDE}O\tTOME"),
    *("Évora", "evora", "Zêzere", "Ab", "ab", " ", "", "🙂", None),
)
_STATES = ("QA", "QA", "QA", "qa ", "QB", "", None)
_TYPES = (
    "credit_card",
    "credit_card",
    "voucher",
    "voucher",
    "VOUCHER",
    "unknown",
    "",
    None,
)
_AMOUNTS = (
    "10.00",
    "10.00",
    "25.50",
    "0.01",
    "100.00",
    "0.00",
    "-10.00",
    "-0.05",
    "99999999.99",
    None,
)

_CSV_FIELD_VALUES = {
    "customer_zip_code_prefix": ("01037", "3.0", "2.5", " -7 ", "1e3", "NA"),
    "customer_city": (
        *("x", '"a,b"', '"say ""hi"""', '"two\nlines"', '"two\r\n\r\nlines"'),
        *("back\\", " pad ", '""', "é" * 100),
    ),
    "customer_state": ("QA", "QB" + " " * 20, "null", "🙂" * 10),
    "order_status": ("delivered", "delivered", '"delivered"', "canceled", "N/A"),
    "payment_sequential": ("1", "2", "+3", ""),
    "payment_type": ("voucher", "boleto", "None"),
    "payment_installments": ("1", "1.5", "0", "nan"),
    "payment_value": (
        "1.005",
        "20",
        ".5",
        "-0.005",
        "12.345e1",
        "99999999.994",
        "#N/A",
    ),
}
_OVERSIZED_VALUES = ("x" * 101, "2147483648e2" + " " * 100 + "x")
_MALFORMED_FIELDS = (
    '"open',
    'in"side',
    '"a"b',
    "line\nbreak",
    "line\r\nbreak",
    "return\r",
    "one,more",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.accounts = ["house", "", "007", "7", "p1", *(f"c{i}" for i in range(45))]
        self.order_ids = [
            "",
            "Z",
            "é",
            "\N{REPLACEMENT CHARACTER}",
            "🙂",
            *(f"o{i}" for i in range(300)),
        ]

    def tables(self) -> dict[str, list[tuple]]:
        files, records = self.archive()
        return {
            "raw_customers": [
                self.customer(customer_id) for customer_id in self.accounts[:40]
            ],
            "raw_orders": [
                self.order(order_id, staged=True) for order_id in self.order_ids[:270]
            ],
            "raw_payments": [self.payment(self.order_ids) for _ in range(450)],
            "customer_updates": self.updates(70, lambda: self.customer(self.account())),
            "order_updates": self.updates(
                200,
                lambda: self.order(self.busy_order(), staged=False, created_share=0.3),
            ),
            "payment_updates": self.updates(
                150, lambda: self.payment([self.busy_order()])
            ),
            "csv_files": files,
            "csv_records": records,
        }

    def account(self) -> str | None:
        return self.pick(
            ["house", self.pick(self.accounts), self.pick([*self.accounts, None, None])]
        )

    def busy_order(self) -> str | None:
        return self.pick(
            [
                "o1",
                self.pick(self.order_ids[250:]),
                self.pick([*self.order_ids[:30], None, None]),
            ]
        )

    def customer(self, customer_id: str | None) -> tuple:
        unique_id = self.pick(
            [None, None, None, "", "🙂", *(f"p{i}" for i in range(45))]
        )
        return (
            customer_id,
            unique_id,
            self.pick([1037, 1037, 2, None]),
            self.pick(_CITIES),
            self.pick(_STATES),
        )

    def time_text(self, readable: bool) -> str | None:
        timestamp = DST_TRANSITION_DATE + datetime.timedelta(
            self.pick(_DAY_OFFSETS), self.pick(_SECOND_OFFSETS)
        )
        unpadded = f"{timestamp.year}-{timestamp.month}-{timestamp.day} {timestamp.hour}:{timestamp.minute}"
        variants = [
            *[str(timestamp)] * 8,
            f" {timestamp}.9999999 ",
            unpadded,
            str(timestamp.date()),
            None,
        ]
        return self.pick(
            variants if readable else [*variants, self.pick(_INVALID_TIMESTAMPS)]
        )

    def order(
        self, order_id: str | None, staged: bool, created_share: float = 0
    ) -> tuple:
        status = (
            "created" if self.random.random() < created_share else self.pick(_STATUSES)
        )
        purchased_at = self.time_text(readable=staged and status is not None)
        return (
            order_id,
            self.account(),
            status,
            purchased_at,
            *(self.time_text(readable=False) for _ in range(4)),
        )

    def payment(self, order_ids: list) -> tuple:
        amount = self.pick(_AMOUNTS)
        order_id = self.pick([*[self.pick(order_ids)] * 8, "o1", None])
        sequence = self.pick([1, 1, 1, 2, 3, 0, None])
        installments = self.pick([1, 1, 3, 7, 120, 121, 0, None])
        return (
            order_id,
            sequence,
            self.pick(_TYPES),
            installments,
            amount and Decimal(amount),
        )

    def updates(self, count: int, make_row) -> list[tuple]:
        rows = []
        for update_id in self.random.sample(range(1_000), count):
            days, seconds, microseconds = map(
                self.pick, ([-1, 0, 0, 1], _SECOND_OFFSETS, [0, 0, 1])
            )
            changed_at = DST_TRANSITION_DATE + datetime.timedelta(
                days, seconds, microseconds
            )
            delay = datetime.timedelta(
                self.pick([0, 0, 0, 2, 5]), self.pick([-5, *_SECOND_OFFSETS])
            )
            rows += [
                (update_id, changed_at, changed_at + delay, *make_row())
            ] * self.pick([1, 1, 1, 2, 3])
        self.random.shuffle(rows)
        return rows

    def archive(self) -> tuple[list[tuple], list[tuple]]:
        """Generate five days of CSV files.

        Covers an all-valid day, a malformed file per dataset preceded by a valid one, and invalid headers.
        """
        daily_scenarios = [
            {CUSTOMERS: "sound", ORDERS: "sound", PAYMENTS: "sound"},
            {ORDERS: "sound", PAYMENTS: "faulty"},
            {CUSTOMERS: "sound", ORDERS: self.pick(["sound", "header only"])},
            {
                CUSTOMERS: "faulty",
                ORDERS: "faulty",
                PAYMENTS: self.pick(["zero bytes", "bad header"]),
            },
            {ORDERS: "unreadable time"},
        ]
        files, records = [(0, datetime.date(2024, 6, 1), "returns", "order_id")], [
            (0, "o1"),
            (99, "of no file"),
        ]
        for day, scenarios in enumerate(daily_scenarios, start=2):
            for dataset, scenario in scenarios.items():
                header, lines = self.file(dataset, scenario)
                records += [(len(files), line) for line in lines]
                files.append(
                    (len(files), datetime.date(2024, 6, day), dataset.name, header)
                )
        return files, [(record_id, *record) for record_id, record in enumerate(records)]

    def file(self, dataset: Dataset, scenario: str) -> tuple[str | None, list[str]]:
        included_columns = (
            dataset.columns[:-1] if dataset is ORDERS else dataset.columns
        )
        columns = self.random.sample(included_columns, len(included_columns))
        header = ",".join(
            self.pick([name, name.upper(), f'"{name}"']) for name in columns
        )
        if scenario in ("zero bytes", "header only"):
            return (header if scenario == "header only" else None), []
        lines = ["", "   "]
        for row_index in range(25):
            fields = {name: self.field(dataset, name, row_index) for name in columns}
            if scenario == "faulty" and row_index % 2:
                fields[self.pick(columns)] = self.pick(
                    [*_OVERSIZED_VALUES, *_MALFORMED_FIELDS]
                )
            if scenario == "faulty" and dataset.key and row_index % 4 == 0:
                fields[dataset.key] = self.pick(
                    ["twice", '"twice"', "NA", "k" + " " * 50, "k" + " " * 60]
                )
            if scenario == "unreadable time" and row_index == 3:
                fields |= {
                    "order_status": "canceled",
                    "order_purchase_timestamp": "2017-02-30",
                }
            lines.insert(self.random.randrange(len(lines)), ",".join(fields.values()))
        if scenario == "bad header":
            header = self.pick(
                [f"{header},{columns[0]}", f"{header},extra", f'{header}"', ""]
            )
        return header, lines

    def field(self, dataset: Dataset, name: str, row_index: int) -> str:
        if name == dataset.key:
            return (
                f"{name[0]}{row_index * self.pick([1, 1, 1, 100]) + 1}"
                if row_index
                else name
            )
        if name in _CSV_FIELD_VALUES:
            return self.pick(_CSV_FIELD_VALUES[name])
        if name.endswith("_id"):
            return self.pick(
                [f"{name[0]}{self.random.randrange(12)}", f"{name[0]}1", "NULL"]
            )
        return self.time_text(readable=True) or ""
