"""Input tables covering the edge cases that the input contract allows.

All data is synthetic, including the corrupted text. It has skewed keys (one customer, one product
and one zip each cover about a third of the rows), orphaned foreign keys and type boundary values.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

NAMES = [
    None,
    "",
    " ",
    "Ana",
    " ana ",
    "ANA",
    "Anna",
    "Åsa",
    "åsa",
    "A😀a",
    "Bo",
    "Bob",
    "a|b",
]
ESCAPING_EDGE_CASES = [
    'a "b", c}',
    "\\N",
    "NULL",
    "tab\t\x01\x1f\x7f/",
    "x\r\ny\\",
    "\u2028\uffff",
]
TEXTS = [*NAMES, *ESCAPING_EDGE_CASES, "é" * 40]
ID_TEXTS = [
    None,
    "",
    "\r",
    " ",
    "-1",
    "+5",
    "1.0",
    "7x",
    "\t8",
    "9\n",
    "٣",
    "0",
    str(2**63),
]
INVALID_DATES = [
    "0000-00-00",
    "00/00/0000",
    "00-00-0000",
    "0000-01-01",
    "2021-02-30",
    "13/1/2020",
]
VALID_DATES = [
    "2024-2-29",
    "02/29/2024\r",
    "7-4-1999",
    "0001-01-01",
    "1582-10-10",
    "12/31/9999",
]
UNSUPPORTED_DATE_FORMATS = [
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 10:00",
    "1/2-2020",
    "24-1-5",
    "soon",
]
DATE_TEXTS = [None, "", *INVALID_DATES, *VALID_DATES, *UNSUPPORTED_DATE_FORMATS]
AMOUNTS = [
    "$1,200.50",
    " 7. ",
    ".99",
    "+4",
    "-$3.005",
    "-0.001",
    "9999.994",
    "4.254" + "9" * 40,
]
PRICE_TEXTS = [
    None,
    "",
    "$",
    ",$",
    "$ ",
    *AMOUNTS,
    "1e2",
    "9999.995",
    "1 2",
    ".",
    "9" * 50,
]
COUNT_TEXTS = [
    None,
    "",
    "5",
    " -3 ",
    "+7\r",
    "3.5",
    "1,200",
    "2147483647",
    "-2147483649",
    "-",
]
ZIP_TEXTS = [
    None,
    "",
    "0",
    "99999",
    "100000",
    "02134-1234",
    " 501 ",
    "0000501\r",
    "73301",
]
EMAILS = [
    " None@Till.invalid",
    None,
    " ",
    *(f"{number}@example.com" for number in range(300)),
]
PRICES = [None, *map(Decimal, ("0.00", "-1.50", "4.25", "4.50", "9999.99", "12.00"))]
QUANTITIES = [None, 0, -2, 1, 1, 2, 3, 2**31 - 1]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    extracts = _generate_extracts(rng)
    return {
        **extracts,
        "csv_lines": _generate_csv_lines(rng, extracts),
        **_generate_shop_and_feeds(rng),
    }


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_extracts(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def maybe_edge_case(edge_cases: list, default):
        return choice(edge_cases) if rng.random() < 0.12 else default

    def make_raw_id(number: int) -> str | None:
        return maybe_edge_case(
            ID_TEXTS, choice(["{}", "{}", "00{}", " {} ", "{}\r\r"]).format(number)
        )

    def make_customer(customer_id: int) -> tuple:
        zip_code = maybe_edge_case(
            ZIP_TEXTS,
            _skewed_choice(rng, ["2134", "02134", *map(str, range(600, 640))]),
        )
        city_state = (
            ("Boston", "MA") if zip_code in ("2134", "02134") else ("Åby", "TX")
        )
        if city_state[0] == "Åby":
            city_state = maybe_edge_case(
                [("åBY ", "tx"), (None, "TX"), (" ", "Texas"), ("", None)], city_state
            )
        names = (maybe_edge_case(TEXTS, choice(NAMES)) for _ in range(2))
        other_fields = (choice(TEXTS) for _ in range(3))
        return (
            make_raw_id(customer_id),
            *names,
            *city_state,
            zip_code,
            *other_fields,
            maybe_edge_case(DATE_TEXTS, "1990-3-7"),
        )

    customers = [make_customer(customer_id) for customer_id in range(1, 151)]
    products = [
        (
            make_raw_id(product_id),
            choice(TEXTS),
            maybe_edge_case(PRICE_TEXTS, "$4.25"),
            maybe_edge_case(COUNT_TEXTS, "3"),
        )
        for product_id in range(1, 41)
    ]
    products += [
        ("", choice(TEXTS), price, choice(COUNT_TEXTS)) for price in PRICE_TEXTS
    ]
    orders = [
        (
            make_raw_id(order_id),
            make_raw_id(_skewed_choice(rng, list(range(1, 160)))),
            *dates,
        )
        for order_id in range(1, 301)
        for dates in [
            (
                maybe_edge_case(DATE_TEXTS, "1/5/2024"),
                choice(VALID_DATES + UNSUPPORTED_DATE_FORMATS),
            )
        ]
    ]
    order_lines = [
        (
            make_raw_id(rng.randint(1, 310)),
            make_raw_id(_skewed_choice(rng, list(range(1, 45)))),
        )
        for _ in range(2000)
    ]
    return {
        "raw_customers": [
            *customers,
            *customers[:8],
            make_customer(20),
            *[(None,) * 10] * 60,
        ],
        "raw_products": [*products, *products[-3:], ("2", "Again", "1", "1")],
        "raw_orders": [
            *orders,
            *orders[:10],
            *[("11", "3", text, None) for text in DATE_TEXTS],
        ],
        "raw_orderlines": order_lines,
    }


def _generate_csv_lines(rng: Random, extracts: dict[str, list[tuple]]) -> list[tuple]:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        skip_quoting = '"' not in text and "," not in text and rng.random() < 0.7
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    lines = [
        ("notes.txt", "notes", 2, "not,an,extract"),
        ("Orders.csv", "Orders", 2, "1,2,,"),
    ]
    for table_name, rows in extracts.items():
        extract_name = table_name.removeprefix("raw_")
        suffixes = ["", "", "\r", ",extra"]
        texts = [
            ",".join(map(format_field, row)) + rng.choice(suffixes) for row in rows
        ]
        texts = ["5,6", "", "  \r", "977", *texts]
        lines += [
            (f"{extract_name}.csv", extract_name, line_no, text)
            for line_no, text in enumerate(texts, 1)
        ]
    return rng.sample(lines, len(lines))


def _generate_shop_and_feeds(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    # Orphaned foreign keys: zip 404, customer 5, product 404 and orders 44 and 45 do not exist.
    zips = [Decimal(number) for number in (2134, 0, 501, 99999, 73301, 60601, 7)]
    customer_ids = [10, -3, 0, 2**40, 2**63 - 1, *range(11, 400)]
    product_ids = [2, -7, 0, 2**35, *range(3, 30)]
    order_ids = [-1, 2**62, *range(250, 1000), *range(20_000, 20_100)]

    def random_date() -> date | None:
        return choice([None, *[date(2023, 6, 1) + timedelta(rng.randrange(570))] * 9])

    def make_customer(customer_id: int) -> tuple:
        email = _skewed_choice(rng, EMAILS)
        birthdate = choice([None, date(1, 1, 1), date(1990, 3, 7), date(1985, 12, 25)])
        contact_fields = choice(TEXTS), choice(TEXTS), choice([None, "555-0100"])
        zip_code = _skewed_choice(rng, [*zips[:-1], None, Decimal(404)])
        return (
            customer_id,
            choice(NAMES),
            choice(NAMES),
            email,
            *contact_fields,
            birthdate,
            zip_code,
        )

    def make_order(order_id: int) -> tuple:
        order_date = random_date()
        ship_date = (
            order_date + timedelta(rng.randint(-1, 9)) if order_date else random_date()
        )
        customer_id = _skewed_choice(rng, [*customer_ids, *[None, 5] * 5])
        return order_id, order_date, choice([None, ship_date, ship_date]), customer_id

    def random_timestamp() -> datetime:
        # The range includes the hour skipped by DST in the test session's time zone.
        return datetime(2025, 3, 8, 2) + timedelta(minutes=30 * rng.randrange(120))

    def make_feed(rows: list[tuple]) -> list[tuple]:
        events = [
            (seq * 10**9 - 5, *row, random_timestamp()) for seq, row in enumerate(rows)
        ]
        return rng.sample(events * 2, len(events) * 3 // 2)

    sold_product_ids = [*product_ids[:-3], 404]
    line_keys = {
        (order_id, _skewed_choice(rng, sold_product_ids))
        for order_id in order_ids[:-20]
        for _ in range(3)
    }
    line_keys = sorted(line_keys | {(-1, 27), (250, 27), (44, 2), (44, 3)})
    changed_keys = [
        *line_keys[:40],
        *(
            (choice(order_ids), _skewed_choice(rng, sold_product_ids))
            for _ in range(60)
        ),
    ]
    ops = ["insert", "delete"] * 8 + ["INSERT", "delete ", "update"]
    changes = [
        (choice(ops), *_skewed_choice(rng, changed_keys), choice(QUANTITIES))
        for _ in range(600)
    ]
    edge_case_keys = [
        (None, 2),
        (250, None),
        (44, 2),
        (45, 3),
        (251, 404),
        (251, 29),
        (250, 27),
        (-1, 27),
    ]
    changes += [(op, *key, 1) for op in ("insert", "delete") for key in edge_case_keys]
    updates = [
        (
            _skewed_choice(rng, [*product_ids[:15], None, 404]),
            choice(TEXTS),
            choice(PRICES),
            choice(QUANTITIES),
        )
        for _ in range(400)
    ]
    return {
        "cities": [
            (n, choice([None, "Åby", "Boston"]), choice([None, "MA", "ma"]))
            for n in zips
        ],
        "customers": [make_customer(customer_id) for customer_id in customer_ids],
        "products": [
            (n, choice(TEXTS), choice(PRICES), choice([*QUANTITIES, 40]))
            for n in product_ids
        ],
        "orders": [make_order(order_id) for order_id in order_ids],
        "order_lines": [(*key, choice(QUANTITIES)) for key in line_keys],
        "line_changes": make_feed(changes),
        "product_updates": make_feed(updates),
    }
