"""Generate a small random shop dataset that respects the table keys but is otherwise full of edge cases.

All data is synthetic: nulls wherever allowed, ties, duplicates, orphaned foreign keys, negative stock,
skewed product and order keys, and deliberately corrupted CSV records.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import at
from tillhouse.schema import ORDER_STATUSES, SOURCE_TABLES

CATEGORIES = {
    "saude": "health_beauty",
    "beleza": "health_beauty",
    "relogios": "watches_gifts",
    "cama": "bed_bath_table",
    "pipas": "hobby_kites",
    "trens": "hobby_trains",
    "loja": "hobbyist",
    "órgãos": "órgãos",
}
CITIES = [
    "São Paulo",
    "sao paulo",
    "SÃO PAULO ",
    "Sa\N{COMBINING TILDE}o Paulo",
    " sao paulo",
    "d'oeste",
    "ü" * 51,
    None,
]
STATES = ["QB", "QB", "QB", "ZJ", "KL", "qb", "QB-QB", None]
ZIPS = ["00100", "00200", "09999", "100", "77777", "0" * 11, None]
TEXTS = [
    "fine",
    "  padded  ",
    "   ",
    'said "no", twice',
    "two\nlines",
    "crlf\r\nend",
    "back\\",
    "🙂" * 40,
    "é" * 256,
    None,
]
BAD_FIELDS = [
    *[
        "",
        '""',
        " 1",
        "1 ",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1e2",
        '"1,5"',
        "-0.004",
        "2.345",
        "-2.345",
        "1\n",
        "٣",
    ],
    *[
        "2147483648",
        "99999999.995",
        "0." + "9" * 45,
        "9" * 45,
        'a"b',
        '"a"b',
        '"open',
        '"a""b"',
        "x" * 51,
    ],
    *[
        "2025-02-30 10:00:00",
        "2025-01-05 24:00:00",
        "2025-1-5 10:00:00",
        "2025-01-05T10:00:00",
        "2025-01-05",
    ],
]


class _TableGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.products = [f"p{i:03d}" for i in range(90)]
        self.customers = [f"c{i:03d}" for i in range(150)]
        self.sellers = [f"s{i}" for i in range(6)]
        self.orders = [f"o{i:03d}" for i in range(260)]

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def known(self, ids: list[str]) -> str:
        return "ghost" if self.random() < 0.04 else self.choice(ids)

    def product(self) -> str:
        return (
            self.products[7]
            if self.random() < 0.33
            else self.known(self.products[: self.choice([9, 20, 80])])
        )

    def money(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.choice([0, -150, 1, 1005, 1999, 2500, 2500, 4990, 19999, 250000])
            )
            / 100,
            0.04,
        )

    def time(self) -> datetime:
        return datetime(2024, 6, 1) + timedelta(
            days=self.randrange(214), minutes=self.choice([0, 1, 600, 1439])
        )

    def after(self, start: datetime, max_days: int) -> datetime | None:
        return self.maybe(start + timedelta(hours=self.randrange(-30, max_days * 24)))

    def address(self, prefix: str) -> dict:
        values = {
            "zip_code_prefix": ZIPS[:4] * 4 + ZIPS,
            "city": CITIES[:6] * 3 + CITIES,
            "state": STATES[:6] * 3 + STATES,
        }
        return {
            f"{prefix}_{name}": self.choice(choices) for name, choices in values.items()
        }

    def category_translation(self, name: str) -> dict:
        return {
            "product_category_name": name,
            "product_category_name_english": CATEGORIES.get(name, "other"),
        }

    def customer(self, customer_id: str) -> dict:
        unique_id = "u00" if self.random() < 0.1 else f"u{self.randrange(110):02d}"
        return {
            "customer_id": customer_id,
            "customer_unique_id": unique_id,
            **self.address("customer"),
        }

    def count(self, count_id: int, counted_at: datetime) -> dict:
        product_id = self.maybe(self.known(self.products))
        quantity = self.maybe(self.choice([-1, 0, 0, 1, 2, 5, 10, 400]))
        return {
            "count_id": count_id,
            "product_id": product_id,
            "counted_at": counted_at,
            "counted_qty": quantity,
        }

    def depot(self, depot_id: int) -> dict:
        return {
            "depot_id": depot_id,
            "depot_state": self.choice(STATES),
            "capacity": self.maybe(self.randrange(9)),
        }

    def leg(self, leg_id: int) -> dict:
        endpoints = {
            name: self.randrange(27) for name in ("from_depot_id", "to_depot_id")
        }
        measures = {
            name: self.maybe(self.randrange(-1, 5))
            for name in ("transit_days", "capacity")
        }
        return {"leg_id": leg_id, **endpoints, **measures}

    def seller(self, seller_id: str) -> dict:
        return {"seller_id": seller_id, **self.address("seller")}

    def point(self) -> dict:
        return {
            **self.address("geolocation"),
            "geolocation_lat": self.maybe(
                self.choice([-34, 5, 0, 23.5, -23.55, -23.12345678, -10])
            ),
            "geolocation_lng": self.maybe(
                self.choice([-74, -35, 0, -46.6, -46.87654321, -50])
            ),
        }

    def article(self, product_id: str) -> dict:
        measures = ["weight_g", "length_cm", "height_cm", "width_cm", "photos_qty"]
        return {
            "product_id": product_id,
            "product_category_name": self.choice(
                [*CATEGORIES, *CATEGORIES, " cama ", "  ", "untranslated", None]
            ),
            **{
                f"product_{name}": self.maybe(self.choice([0, -1, 12, 40, 900]))
                for name in measures
            },
        }

    def order(self, order_id: str) -> dict:
        purchased_at = self.time()
        return {
            "order_id": order_id,
            "customer_id": self.known(self.customers),
            "order_status": self.choice(
                [*["delivered"] * 20, "canceled", *ORDER_STATUSES, "Delivered", None]
            ),
            "order_purchase_timestamp": purchased_at,
            "order_approved_at": self.after(purchased_at, 2),
            "order_delivered_carrier_date": self.after(purchased_at, 6),
            "order_delivered_customer_date": self.after(purchased_at, 45),
            "order_estimated_delivery_date": self.after(purchased_at, 30),
        }

    def item(self, order_id: str, item_id: int, product_id: str) -> dict:
        return {
            "order_id": order_id,
            "order_item_id": item_id,
            "product_id": product_id,
            "seller_id": self.known(self.sellers),
            "shipping_limit_date": self.maybe(self.time()),
            "price": self.money(),
            "freight_value": self.money(),
        }

    def payment(self, order_id: str, sequence_no: int) -> dict:
        return {
            "order_id": order_id,
            "payment_sequential": sequence_no,
            "payment_type": self.choice(
                ["credit_card", "credit_card", "boleto", "voucher", "v" * 21, None]
            ),
            "payment_installments": self.choice([1, 1, 3, 10, 0, None]),
            "payment_value": self.money(),
        }

    def review(self, order_id: str, review_id: str) -> dict:
        created_at = self.time()
        return {
            "review_id": review_id,
            "order_id": order_id,
            "review_score": self.choice([1, 2, 3, 4, 4, 5, 5, 5, 0, 6, None]),
            "review_comment_title": self.choice(TEXTS),
            "review_comment_message": self.choice(TEXTS),
            "review_creation_date": created_at,
            "review_answer_timestamp": self.after(created_at, 4),
        }

    def stock(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "stock_qty": self.choice([0, 0, -3, 1, 2, 3, 4, 6, 9, 40, 2**31 - 1]),
            "safety_stock": self.choice([0, -1, 2, 2, 3, 3, 2**31 - 1]),
            "last_updated": self.maybe(self.time()),
        }

    def request(self, request_id: int) -> dict:
        request_type = self.choice(
            [
                *["ORDER"] * 8,
                "RESTOCK",
                "RESTOCK",
                "BULK_RESTOCK",
                "ADJUST",
                "ADJUST",
                "TRANSFER",
            ]
        )
        request_hour = self.randrange(150) * 8
        product_ids = [
            self.choice([self.product(), f" {self.product()} ", "", " "])
            for _ in range(self.randrange(13))
        ]
        return {
            "request_id": request_id,
            "requested_at": at(request_hour),
            "received_at": at(
                request_hour
                + self.choice([0, 0, 0, 1, 9, 23, 24, 24.01, 200, -3, -400])
            ),
            "request_type": request_type,
            "product_id": self.maybe(self.product(), 0.03),
            "product_id_list": (
                self.maybe(",".join(product_ids))
                if request_type == "BULK_RESTOCK"
                else None
            ),
            "quantity": self.maybe(self.choice([-7, -4, -2, -1, 0, 1, 2, 2, 3, 5, 8])),
            "customer_id": self.maybe(self.known(self.customers), 0.03),
            "seller_id": self.maybe(self.known(self.sellers), 0.03),
            "price": self.money(),
            "freight_value": self.money(),
            "reason": self.choice(TEXTS),
        }

    def record_text(self, row: dict, columns: list[str]) -> str | None:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = any(char in text for char in '",\r\n') or self.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        fields = [format_field(row.get(name)) for name in columns]
        corruption_roll = self.random()
        if corruption_roll < 0.3:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        elif corruption_roll < 0.36:
            fields = self.choice([fields[:-1], [*fields, ""], []])
        return self.maybe(",".join(fields) + self.choice(["", "", "\r", "\r\r"]), 0.01)

    def records(self) -> list[dict]:
        def pick_id(existing_ids: list[str]) -> str:
            return (
                self.choice(existing_ids)
                if self.random() < 0.4
                else f"new{self.randrange(12)}"
            )

        row_factories = {
            "category_translation": lambda: self.category_translation(
                self.choice(["cama", "untranslated", "nova"])
            ),
            "customers": lambda: self.customer(pick_id(self.customers)),
            "sellers": lambda: self.seller(pick_id(self.sellers)),
            "geolocation": self.point,
            "products": lambda: self.article(pick_id(self.products)),
            "shop_orders": lambda: {
                **self.order(pick_id(self.orders[:9])),
                "customer_id": pick_id(self.customers),
            },
            "order_items": lambda: self.item(
                pick_id(self.orders), self.randrange(1, 3), pick_id(self.products)
            ),
            "order_payments": lambda: self.payment(
                pick_id(self.orders), self.randrange(1, 3)
            ),
            "order_reviews": lambda: self.review(
                pick_id(self.orders), pick_id(["r001", "r002"])
            ),
        }
        files = [
            (day, table.name, table.columns)
            for day in range(4)
            for table in SOURCE_TABLES
        ]
        self.shuffle(files)
        records = []
        for day, table, columns in [*files, (0, "coupons", ["code"])]:
            rows = [row_factories.get(table, dict)() for _ in range(25)]
            texts = [
                "\N{BYTE ORDER MARK}" + ",".join(columns),
                *[self.record_text(row, columns) for row in rows],
            ]
            for record_no, text in enumerate(texts, 1):
                metadata = {
                    "file_name": f"{day}/{table}.csv",
                    "target_table": table,
                    "record_no": record_no,
                }
                records.append(
                    {
                        **metadata,
                        "record_id": len(records),
                        "received_at": at(24 * day),
                        "record_text": text,
                    }
                )
        return records


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _TableGenerator(seed)
    order_ids = [*gen.orders[:240], "lost1", "lost2"]
    baskets = {
        order_id: [gen.product() for _ in range(gen.choice([1, 1, 2, 3, 4, 7]))]
        for order_id in order_ids
    }
    baskets.update(
        {order_id: gen.sample(gen.products[:82], 70) for order_id in gen.orders[:6]}
    )
    review_keys = sorted(
        {(gen.choice(order_ids), f"r{gen.randrange(500):03d}") for _ in range(300)}
    )
    reviews = [gen.review(order_id, review_id) for order_id, review_id in review_keys]
    requests = [gen.request(request_id) for request_id in gen.sample(range(5000), 600)]
    points = [gen.point() for _ in range(80)]
    tables = {
        "category_translation": [gen.category_translation(name) for name in CATEGORIES],
        "customers": [gen.customer(customer_id) for customer_id in gen.customers],
        "sellers": [gen.seller(seller_id) for seller_id in gen.sellers],
        "geolocation": points + points[:20],
        "products": [gen.article(product_id) for product_id in gen.products],
        "shop_orders": [gen.order(order_id) for order_id in gen.orders],
        "order_items": [
            gen.item(order_id, item_id, product_id)
            for order_id, product_ids in baskets.items()
            for item_id, product_id in enumerate(product_ids, gen.choice([1, 1, 4]))
        ],
        "order_payments": [
            gen.payment(order_id, i)
            for order_id in [*gen.orders, "lost1"]
            for i in range(gen.randrange(3))
        ],
        "order_reviews": reviews + gen.choices(reviews, k=40),
        "inventory": [
            gen.stock(product_id)
            for product_id in [*gen.products[:3], *gen.products[4:], "unlisted"]
        ],
        "stock_requests": requests + gen.choices(requests, k=50),
        "csv_records": gen.records(),
    }
    for stock in tables["inventory"]:
        if stock["product_id"] == gen.products[7]:
            stock.update(stock_qty=9, safety_stock=3)
    for rows in tables.values():
        gen.shuffle(rows)
    request_times = [request["requested_at"] for request in requests[:12]]
    counts = [gen.count(count_id, gen.choice(request_times)) for count_id in range(250)]
    depots = [gen.depot(depot_id) for depot_id in range(25)]
    legs = [gen.leg(leg_id) for leg_id in range(120)]
    return {
        **tables,
        "stock_counts": counts + counts[:20],
        "depots": depots,
        "carrier_legs": legs,
    }
