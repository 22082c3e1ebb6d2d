"""Test data for a small retail chain, dense in edge cases.

Values are drawn from small pools, so ties, nulls, orphaned keys, duplicates and corrections are
frequent. Keys are skewed: one order, product, customer and store each account for about a third of
the rows. All personal data is synthetic, and the malformed file lines are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from salesmart import model

MAX_BIGINT = 2**63 - 1

TEXTS = [None, "", " ", "Ann", "ann", "Ann ", 'O\'Hara, "Jo"', "Zoë", "Zoë", "a\nb"]
LONG_TEXT = "Ж\U0001f600" * 20_000
CATEGORIES = [*model.CATEGORIES, None, "", "sports", "Kids' Corner", "Ａ", "\U0001f600"]
REGIONS = ["Coast", "Lakes", "coast", "Coast ", None]
STATUSES = [*["completed"] * 9, "returned", "cancelled", "Completed", "", None]
DAYS = [
    None,
    date(2022, 12, 30),
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2023, 10, 15),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 12, 31),
    date(2025, 1, 2),
]
INGESTION_TIMES = [
    datetime(2023, 3, 31, 23, 59, 59),
    datetime(2024, 9, 30, 23, 59, 59, 999_999),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 8),
]

ORDER_LINES = [
    '{"order_id":1,"customer_id":2,"store_id":3,"order_date":"2025-02-01","status":"returned"}',
    '{"status":"completed","order_date":"2025-02-02","order_id":"1","channel":"\\u00e9 \\"x\\""}',
    ' {"order_id":-7, "order_date":"2024-02-29", "status":"completed", "gift":{"order_id":5}} ',
    '{"order_id":"007","customer_id":17.0,"store_id":1e3,"order_date":"2025-02-30"}',
    '{"order_id":9223372036854775808,"customer_id":9223372036854775807,"store_id":" 1"}',
    '{"order_id":2,"order_date":"2025-2-3","status":"completed","Order_ID":true,"tags":[1]}',
    '{"order_id":3,"customer_id":null,"order_date":"2025-02-03","status":"cancelled","a.b":1}',
    '{"order_id":4,"order_date":"2025-02-03","status":"completed"} trailing',
    '{"order_id":5,"order_date":"2025-02-03","status":"compl',
    '[{"order_id":6}]',
    "{'order_id':6}",
    "{}",
    "null",
    "plain text",
    "\t",
    "  ",
    "",
]
CUSTOMER_LINES = [
    ",".join(model.CUSTOMERS.columns),
    "1,Ann Lee,ann@mail.example,Town,QA,2024-02-29,Standard,30",
    '2,"Lee, ""Jo""",NULL, Town\\,"",2023-02-29,,030',
    '-3,"back\\",x,"\\""",QA,2024-1-1,  , 30',
    "9223372036854775808,,,,,2024-01-01T00:00,,+30",
    ",,,,,,,",
    ",,,,,,",
    ",,,,,,,,",
    "#4,hash,,,,,,٣٠",
    f"5,{LONG_TEXT},,,,,,1.0",
    "  ",
    "",
]


def _build_calendar_rows():
    days = (date(2023, 1, 1) + timedelta(offset) for offset in range(731))
    return [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            day.weekday(),
            f"{day:%A}",
            day.weekday() > 4,
        )
        for day in days
        if day != date(2023, 10, 15)
    ]


def _files(lines, extension):
    file_names = [f"a.{extension}", f"b +%=é.{extension}", f"_2025.{extension}"]
    return [
        (file_name, line_number, text)
        for file_name in file_names
        for line_number, text in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_key(count):
        return (
            1
            if rng.random() < 0.3
            else choice([None, -5, 0, MAX_BIGINT, MAX_BIGINT - 1, *range(count)])
        )

    def random_amount(*options):
        return None if rng.random() < 0.04 else Decimal(choice(options))

    def make_bronze_rows(count, make_row):
        rows = [
            (*make_row(), seq, choice(INGESTION_TIMES))
            for seq in rng.sample(range(count), count)
        ]
        return [*rows, *rng.choices(rows, k=count // 10), *[rows[0]] * (count // 3)]

    def make_customer_attributes():
        name = choice([*TEXTS, LONG_TEXT])
        email = choice(
            ["a@mail.example", " A@MAIL.EXAMPLE", "@", "@", "a＠mail.example", None]
        )
        age = choice([18, 40, 40, 40, 100, 17, 101, None])
        return name, email, choice(TEXTS), "QA", choice(DAYS), choice(TEXTS), age

    def make_product():
        cost = random_amount("0.01", "1.00", "1.00", "2.01", "1004.00", "0.00", "-1.00")
        price = random_amount("2.01", "10.00", "10.00", "1005.00")
        return (
            skewed_key(30),
            choice(TEXTS),
            choice(CATEGORIES),
            choice(TEXTS),
            cost,
            price,
        )

    def make_store():
        return (
            skewed_key(20),
            choice(TEXTS),
            choice(TEXTS),
            "QA",
            choice(REGIONS),
            choice(DAYS),
        )

    def make_order():
        return (
            skewed_key(200),
            skewed_key(45),
            skewed_key(24),
            choice(DAYS),
            choice(STATUSES),
            choice(["web", "WEB", None]),
        )

    def make_order_item():
        price = random_amount(
            "2.01", "9.48", "9.49", "10.00", "10.01", "10.02", "1005.00", "0.00"
        )
        discount = random_amount(
            "0.00", "0.00", "0.05", "0.07", "0.50", "1.00", "1.00", "1.01", "-0.01"
        )
        return (
            skewed_key(900),
            skewed_key(210),
            skewed_key(34),
            choice([1, 1, 1, 2, 3, 1000, 0, None]),
            price,
            discount,
        )

    change_types = ["insert", "update_preimage", "update_postimage", "delete", "DELETE"]
    changes = {
        (
            skewed_key(50) or 0,
            choice(change_types),
            rng.randrange(6),
        ): make_customer_attributes()
        for _ in range(150)
    }
    change_feed = [
        (customer_id, *attributes, change_type, version, datetime(2025, 2, 1 + version))
        for (customer_id, change_type, version), attributes in changes.items()
    ]
    return {
        model.CUSTOMERS.bronze: make_bronze_rows(
            200, lambda: (skewed_key(40), *make_customer_attributes())
        ),
        model.PRODUCTS.bronze: make_bronze_rows(150, make_product),
        model.STORES.bronze: make_bronze_rows(80, make_store),
        model.ORDERS.bronze: make_bronze_rows(600, make_order),
        model.ORDER_ITEMS.bronze: make_bronze_rows(2000, make_order_item),
        model.CALENDAR_TABLE: _build_calendar_rows(),
        model.CUSTOMER_FEED_TABLE: change_feed + change_feed[:20],
        model.GROUP_MEMBERS_TABLE: [
            ("login001", "admins"),
            ("login001", "analysts"),
            ("login002", "Analysts"),
            ("login002", "former_analysts"),
            ("Login002", "admins"),
        ],
        model.LANDING_ORDERS_TABLE: _files(ORDER_LINES, "json"),
        model.LANDING_CUSTOMERS_TABLE: _files(CUSTOMER_LINES, "csv"),
    }
