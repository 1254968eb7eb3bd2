"""Hand-written test tables. All names, amounts and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta

# Small enough to calculate every expected value by hand.
TINY_SHOP = {
    "products": [
        (1, "classic", 10, 40, "milk, sugar"),
        (2, "premium", 25, 50, "Milk,cream , milk,"),
        (6, "classic", 12, 30, "cocoa"),
        (7, "premium", 20, 0, None),
    ],
    "customers": [
        (1, "Ana", "cafe", "vip", "weekly", 300, "vanilla", "North"),
        (2, "Ben", "household", "new", "sporadic", 100, "lime", "South"),
        (3, "Cy", "office", "vip", "monthly", 500, "corn", "North"),
    ],
    "tickets": [
        (1, "2024-01-01 13:59:59", 1, "credit", 130),
        (2, "2024-01-01 13:10:00", 2, "cash", 40),
        (3, "2024-01-08 14:00:00", 1, "debit", 121),
        (4, "2024-02-29 20:00:00", 2, "voucher", 50),
        (5, "2024-12-30 08:00:00", 1, "cash", 10),
    ],
    "ticket_lines": [
        (1, 1, 1, 2, 40, "wholesale"),
        (1, 2, 1, 1, 50, "counter"),
        (2, 1, 9, 1, 40, "counter"),
        (3, 6, 1, 3, 30, "wholesale"),
        (3, 6, 2, 1, 31, "wholesale"),
        (4, 2, 1, 1, 50, "online"),
    ],
    "shifts": [
        ("2024-01-01", "morning", 2, "cash", 50),
        ("2024-01-01", "afternoon", 4, "cash", 50),
        ("2024-01-01", "night", 0, "cash", 60),
        ("2024-01-01", "inventory", 1, "cash", 40),
    ],
    "daily_context": [("2024-01-01", 15, 0, "New Year"), ("2024-01-08", 30, 26, None)],
}

_LARGEST_ID = 2**63 - 1
_LARGEST_AMOUNT = 99_999_999.99

_EDGE_CASE_PRODUCTS = [
    (-3, "classic", 1, 2, ""),
    (0, "classic", 10, 40, " , ,"),
    (1, "classic", 10, 40, "milk, sugar,MILK"),
    (2, "premium", 25.55, 32, "Crème ,\tsalt,  sugar"),
    (3, "Premium", None, 20, None),
    (5, "light", 30, 20, 'a "quoted"\nline, back\\slash'),
    (6, "classic", 12, 0, None),
    (7, "junior", 5, None, "cocoa," * 7000),
    (8, None, 5, 9, "milk"),
    (75, "limited", _LARGEST_AMOUNT, 0.01, "agave"),
    (76, "limited", 3, 9, "milk"),
]

_EDGE_CASE_CUSTOMERS = [
    (-1, "", "", "", "", 0, "", ""),
    (1, "Walk-in", "individual", "occasional", "weekly", 80, "vanilla", "Centro"),
    (2, ' Quinn, "Q" \\ \r\n', "café", "vip", "monthly", 120.55, "Vanilla", "Centro"),
    (3, "🍦" * 100, "cafe", "VIP", "weekly", None, "chocolate", "centro"),
    (4, None, None, "vip", None, 10, None, "Norte"),
    (5, "Twin", "office", None, "sporadic", 15, "lime", None),
    (6, "Twin", "office", "frequent ", "sporadic", 15, "lime", "Norte"),
    (7, "x" * 101, "reseller", "new", "weekly", -5, "tequila", "ü" * 255),
    (8, "Never buys", "household", "dormant", "sporadic", 1, "corn", "Sur"),
    (9, "No totals", "household", "frequent", "sporadic", 1, "corn", "Sur"),
    (10,),
    (_LARGEST_ID, "Last", "office", "new", "weekly", 7, "corn", "Sur"),
]

_EDGE_CASE_TICKETS = [
    (-5, "2021-01-01 00:00:00", -1, "", 0),
    (1, "2022-01-02 07:59:59.999999", 1, "cash ", 10.01),
    (2, "2024-12-30 23:59:59", 2, "credit", 0.50),
    (3, "2024-01-01 08:00:00", 2, "credit", -20.25),
    # Daylight saving skips this time in much of North America.
    (4, "2024-03-10 02:30:00", 3, "Credit", _LARGEST_AMOUNT),
    (5, "2024-03-10 02:30:00", 3, "Credit", -_LARGEST_AMOUNT),
    (6, "2024-05-06 14:00:00", None, "qr", 2.50),
    (7, "2024-05-12 19:59:59", 404, None, 1500),
    (8, "2024-05-08 20:00:00", 9, "debit", None),
    (9, None, 4, "debit", 121),
    (10,),
    (11, "2024-02-29 13:00:00", 7, "voucher", 33.33),
    (12, "2024-02-29 13:00:00", 7, "voucher", 33.33),
    (13, None, 10, "transfer", None),
    (_LARGEST_ID, "2023-04-30 12:00:00", _LARGEST_ID, "cash", 5),
]

_EDGE_CASE_LINES = [
    (1, 1, 1, 1, 10.01, "wholesale"),
    (2, 1, 1, 2, 0.10, "wholesale"),
    (2, 1, 2, 2, 0.15, "wholesale"),
    (2, 6, 1, 4, 0, "Wholesale"),
    (3, 2, 3, -1, 20.25, "wholesale"),
    (4, 75, 1, 2**31 - 1, 1000, "wholesale"),
    (5, 75, 1, -(2**31) + 1, 1000, "online"),
    (6, 0, 1, None, 2.50, "wholesale"),
    (6, -3, 1, 0, None, None),
    (7, 999, 1, 3, 500, "wholesale"),
    (8, 8, 1, 1, 9, "wholesale"),
    (9, 3, 1, 1, None, "wholesale"),
    (11, 76, 1, 1, 33.33, "counter"),
    (777, 7, 1, 5, 4, "wholesale"),
    (_LARGEST_ID, _LARGEST_ID, _LARGEST_ID, 1, 5, "counter"),
]

_EDGE_CASE_SHIFTS = [
    ("2020-06-01", "morning", 3, None, 50),
    ("2024-01-01", "morning", 0, "cash", 50.55),
    ("2024-01-01", "afternoon", None, "", 50),
    ("2024-03-10", "Morning", 2, "cash", None),
    ("2024-03-10", "inventory", 1, "cash", 40),
    ("2024-05-06", "afternoon", 8, "cash", 45),
    ("2024-05-08", "night", -2, "cash", 60),
    ("2024-05-08", "night ", 2, "cash", 60),
    ("2024-05-12", "afternoon", 3000, "cash", 45),
    ("2024-05-12", "a shift with far too long a name", 1, "cash", 45),
]

_EDGE_CASE_DAYS = [
    ("2020-06-01", 35, 0, None),
    ("2024-01-01", 20, 10, " "),
    ("2024-02-29", 20.01, 10.01, ""),
    ("2024-03-10", 28, 25, "Fête " * 200),
    ("2024-05-06", 28.01, 25.01, None),
    ("2024-05-08", None, 3, None),
    ("2024-05-10", -999.99, 999.99, None),
    ("2024-05-12", -4, None, "Fair"),
]

_EDGE_CASE_HOLIDAY_RULES = [
    (1, None, 1, 1),
    (2, "", None, None, "2024-01-01"),
    (9, "Second rule", 1, 1),
    (3, "New Year", 1, 1),
    (4, "Leap Day", 2, 29),
    (5, "No such day", 4, 31),
    (6, "No day", 5),
    (7, "Overflow", 4, 36),
    (8, "Yearly", 3, 10),
    (11, " ", 5, 6, "2024-03-10"),
    (12, "Entered later", None, None, "2024-03-10"),
]

_EDGE_CASE_FEED = [
    (1, "2025-01-01 10:00:00", 3_000_000_000, "2025-01-01 09:00:00", 1, "cash", 10),
    (1, "2025-01-01 10:00:00", 3_000_000_000, "2025-01-01 09:00:00", 1, "cash", 10),
    (2, "2025-01-01 09:00:00", 3_000_000_000, "2025-02-01 09:00:00", 2, "qr", 99),
    (3, "2025-01-02 10:00:00", -5, "2025-01-02 09:00:00", 8, "", 0),
    (4, "2025-01-02 11:00:00", 2, "2024-12-30 23:59:59", 2, "credit", 0.50),
    (6, "2025-01-03 10:00:00", 3, None, None, None, None),
    (5, "2025-01-03 10:00:00", 3, "2024-01-01 08:00:00", 2, "credit", 1),
    (7, "2025-01-03 11:00:00", None, "2025-01-03 10:00:00", 1, "cash", 4),
    (7, "2025-01-03 11:00:00", None, "2025-01-03 10:00:00", 1, "cash", 4),
    (8, "2025-01-04 10:00:00", 10),
    (9, "2025-01-04 11:00:00", 14),
    (10, "2025-01-04 12:00:00", 1, "2022-01-02 07:59:59.999999", 1, "cash", 10.01),
    (11, "2025-01-05 10:00:00", 9, "2024-03-10 02:30:00", 404, "debit", None),
]

_EDGE_CASE_CSV = {
    "products": [
        '1,classic,10,40.005,"milk, sugar"',
        "2,premium,99999999.995,1,",
        "3,light,-0.004,99999999.994,cream",
        '4,junior,1,2,"' + 'a "" b, ' * 3000 + '"',
    ],
    "customers": [
        '1,"Quinn, ""Q""",cafe,vip,weekly,10.5,vanilla, Centro ',
        "001,Sent again,cafe,vip,weekly,10.5,vanilla,Centro",
        "2,Too long,cafe," + "s" * 51 + ",weekly,1e3,vanilla,Centro",
        '2,"",,,,,,"two\nlines"',
        "3," + "🍦" * 100 + ',back\\slash,"""",,-0,,',
        ",No key,cafe,vip,weekly,1,vanilla,Centro",
        '4,Stray " quote,cafe,vip,weekly,1,vanilla,Centro',
        '5,"Open quote,cafe,vip,weekly,1,vanilla,Centro',
        '6, "Space first",cafe,vip,weekly,1,vanilla,Centro',
        '7,"Text"after,cafe,vip,weekly,1,vanilla,Centro',
    ],
    "tickets": [
        "1,2024-10-01 09:00:00,1,cash,10.005",
        '"2","2024-02-29 23:59:59","","","-10.005"',
        "3,2024-10-01 09:00:00,4,cash,1",
        "3,2024-10-01 09:00:00,1,cash,1",
        "4,2023-02-29 09:00:00,+1,cash,12.",
        "5,2024-10-01 24:00:00, 1,cash,.5",
        "6,2024-10-01T09:00:00,1.0,cash,100000000",
        "7,2024-10-01 09:00:60,٣,cash,1\n",
        "9223372036854775807,,,,",
        "9223372036854775808,,,,",
        "8,2024-10-01 09:00:00,1,cash",
        "9,2024-10-01 09:00:00,1,cash,1,",
        " ",
        "",
        None,
    ],
    "ticket_lines": [
        "1,1,1,2,5.005,counter",
        "1,01,1,9,9,counter",
        "1,2,1,1,1,counter",
        "2,3,1,,1,",
        "3,1,1,1,1,online",
        "4,9,1,-2147483648,1,online",
        "1,1,2,2147483648,1,online",
        "1,,,1,1,online",
    ],
    "shifts": [
        "2024-10-01,morning,3,cash,50",
        "2024-10-01,Morning,3,cash,50",
        '2024-10-01,"morning",4,cash,50',
        "2024-10-1,,3,cash,50",
    ],
    "daily_context": [
        "2024-10-01,999.994,0, ",
        "2024-10-02,999.995,0,",
        "0000-01-01,1,1,",
    ],
}


def staged(lines_by_table: dict[str, list[str | None]]) -> list[tuple]:
    """Convert CSV lines to staging rows, with one file per table and a header line prepended."""
    lines = [
        (table, f"{table}.csv", line_no, line)
        for table, records in lines_by_table.items()
        for line_no, line in enumerate(["A,Header", *records], start=1)
    ]
    return [(record_id, *line) for record_id, line in enumerate(lines, start=1)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Combine the edge-case rows with enough regular sales to fit models, with a one-month gap."""
    rng = random.Random(11)
    tickets, lines, days = [], [], []
    for offset in range(0, 1090, 3):
        day = date(2021, 1, 4) + timedelta(offset)
        if (day.year, day.month) == (2022, 7):
            continue
        weather = rng.randint(10, 34), rng.choice([0, 0, 15, 30])
        days.append((day, *weather, rng.choice(["", "Fair"])))
        for _ in range(rng.randint(1, 3)):
            ticket_id = 1000 + len(tickets)
            ts = f"{day} {rng.randint(8, 22):02}:15:00"
            customer_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None])
            payment_method = rng.choice(["cash", "debit", "credit", "qr"])
            tickets.append(
                (
                    ticket_id,
                    ts,
                    customer_id,
                    payment_method,
                    rng.randint(100, 30000) / 100,
                )
            )
            for product_id in rng.sample([1, 2, 3, 5, 6, 8, 76], rng.randint(1, 5)):
                channel = rng.choice(["counter", "online", "wholesale"])
                lines.append(
                    (ticket_id, product_id, 1, rng.randint(1, 4), 19.99, channel)
                )

    lookup_tables = ("products", "shifts", "daily_context")
    return {
        "products": _EDGE_CASE_PRODUCTS,
        "customers": _EDGE_CASE_CUSTOMERS,
        "tickets": _EDGE_CASE_TICKETS + tickets,
        "ticket_lines": _EDGE_CASE_LINES + lines,
        "shifts": _EDGE_CASE_SHIFTS,
        "daily_context": _EDGE_CASE_DAYS + days,
        "holiday_rules": _EDGE_CASE_HOLIDAY_RULES,
        "ticket_feed": _EDGE_CASE_FEED,
        # Each staging table also contains lines that its readers should ignore.
        "csv_records": staged(
            {**_EDGE_CASE_CSV, "products": ["9,classic,1,1,"], "suppliers": ["1,x"]}
        ),
        "csv_lookups": staged(
            {**{name: _EDGE_CASE_CSV[name] for name in lookup_tables}, "tickets": ["x"]}
        ),
    }
