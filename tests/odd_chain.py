"""Edge-case test data for a small retail chain. The malformed files are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import (
    HEADER,
    UNKNOWN_ID,
    make_ledger_entry,
    make_csv_line,
    make_sale,
)

FILES = {
    "sales_data/": [],
    "sales_data/a/plain.csv": [
        HEADER,
        make_csv_line(),
        make_csv_line(),
        make_csv_line("", customer=2),
        make_csv_line(store=""),
    ],
    "sales_data/b/plain.csv": [
        HEADER,
        make_csv_line(),
        make_csv_line(),
        make_csv_line("", customer=2),
        make_csv_line(store=""),
    ],
    "sales_data/b/shuffled.csv": [
        HEADER,
        make_csv_line(),
        make_csv_line("", customer=2),
        make_csv_line(),
        make_csv_line(store=""),
    ],
    "sales_data/l'été 1.csv": [
        "",
        "  ",
        HEADER,
        make_csv_line("1.005", seller=UNKNOWN_ID),
        "",
        HEADER,
    ],
    "sales_data/reordered.csv": [
        'total_cost,"quantity",price,sales_person_id,sales_date,product_name,store_id,customer_id',
        '-2.505, +01 ,2.5,002,2024-02-29,"jam, ""red""",2,1099511627776',
        '5,1,5,3,,\\чай ,3,"4"',
    ],
    "sales_data/extras.csv": [
        f'mode,{HEADER},"note, free text",mode',
        f'cash,{make_csv_line(customer=3)},"a ""b"", c",007',
        f',{make_csv_line(customer=5)},"",',
        f'card,{make_csv_line()},"runs on',
        "",
        'and ends",x',
        f'card,{make_csv_line()},"cut off',
    ],
    "sales_data/damaged.csv": [
        HEADER,
        make_csv_line() + ",",
        "1,1,tea",
        make_csv_line('1"0'),
        make_csv_line("n/a"),
        make_csv_line('"1,250.00"'),
        make_csv_line("1" * 17),
        make_csv_line("1e3", customer="1.0"),
        make_csv_line(seller='"[1, 2]"'),
        make_csv_line(customer="9" * 20),
        "1,1,tea,2025-02-30,1,10.00,1,10.00",
        "1,1,tea,2025-04-10,1,10.00,2147483648,10.00",
        ",,,,,,,",
    ],
    "sales_data/header only.csv": [HEADER],
    "elsewhere.csv": [HEADER],
    "sales_data/no store.csv": [
        HEADER.replace("store_id,", ""),
        "1,tea,2025-04-10,1,10.00,1,10.00",
    ],
    "sales_data/twice.csv": [f"{HEADER},price", make_csv_line() + ",10.00"],
    "sales_data/case.csv": [
        HEADER.replace("customer_id", "Customer_ID"),
        make_csv_line(),
    ],
    "sales_data/semicolons.csv": [
        HEADER.replace(",", ";"),
        make_csv_line().replace(",", ";"),
    ],
    "sales_data/bad quote.csv": [f'"{HEADER}', make_csv_line()],
    "sales_data/zero.csv": [],
    "sales_data/blank.csv": ["", " "],
    "sales_data/upper.CSV": [HEADER, make_csv_line()],
    "sales_data/a/_SUCCESS": [],
}

LEDGER = [
    make_ledger_entry(1, "plain.csv", "A"),
    make_ledger_entry(2, "plain.csv", "I"),
    make_ledger_entry(3, "extras.csv", "I"),
    make_ledger_entry(4, "extras.csv", "A"),
    make_ledger_entry(5, "extras.csv", "A"),
    make_ledger_entry(6, "reordered.csv", None),
    make_ledger_entry(7, "upper.CSV", "A"),
    make_ledger_entry(8, "zero.csv", "I"),
    make_ledger_entry(9, "gone.csv", "A"),
    make_ledger_entry(10, None, "A"),
    make_ledger_entry(11, "", "A"),
    make_ledger_entry(12, "damaged.csv", "a"),
]


def sales() -> list[tuple]:
    """Generate random sales with nulls in every column, plus fixed edge cases. A third are duplicates of one sale."""
    choice = random.Random(7).choice
    random_sales = []
    for _ in range(600):
        sales_date = date(2024, 12, 1) + timedelta(choice(range(0, 125, 4)))
        arrival_delay = timedelta(days=choice([1, 1, 1.5, 7.9, 8, 45, -1]))
        landed_at = datetime.fromordinal(sales_date.toordinal()) + arrival_delay
        price = choice(["10.00", "9.00", "2.50", "0.00"])
        quantity = choice([1, 1, 2, 3, 0, -1])
        random_sales.append(
            make_sale(
                choice([str(Decimal(price) * quantity)] * 8 + ["0.01", None]),
                customer=choice([1, 1, 1, 1, 2, 3, 4, 5, 2**40, UNKNOWN_ID, None]),
                store=choice([1, 1, 1, 1, 2, 3, UNKNOWN_ID, None]),
                seller=choice([1, 1, 2, 3, 4, 5, 6, 7, UNKNOWN_ID, None]),
                day=choice([sales_date.isoformat()] * 15 + [None]),
                landed=choice([landed_at.isoformat()] * 15 + [None]),
                product=choice(
                    [
                        "tea",
                        "tea",
                        " TEA ",
                        'jam, "red"',
                        "чай",
                        "",
                        "😀",
                        "\uff21",
                        None,
                    ]
                ),
                price=choice([price] * 15 + [None]),
                quantity=choice([quantity] * 15 + [None]),
                mode=choice(["cash", " Cash", "CARD", "", " ", None]),
            )
        )
    edge_cases = [
        make_sale("100000000.00", customer=2, day="2024-06-01"),
        make_sale("0.50", seller=1, day="2024-07-01"),
        make_sale("0.50", seller=2, day="2024-07-31", landed="2024-08-03"),
        make_sale("-0.50", day="2024-08-01", landed="2025-02-15"),
        make_sale(None, day="2024-09-01"),
        make_sale(day="2042-01-01", landed="2025-01-05"),
        make_sale(day="2000-01-01", landed="2025-03-01"),
    ]
    return random_sales + edge_cases + [make_sale(landed="2025-02-11")] * 300
