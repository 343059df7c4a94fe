"""Marketplace test datasets. All data is synthetic, including review comments and invalid values."""

from datetime import datetime, timedelta
from hashlib import md5
from random import Random

from stallbook.sources.schemas import SOURCE_SCHEMAS
from tests.support.rows import ShopData, to_csv_text, header, landing_files, table

INVALID_TIMESTAMPS = (
    "",
    "sem registro",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2024-02-30 10:15:00",
    "2024-11-05",
    "2024-11-05T10:00:00",
    "2024-11-05 24:00:00",
    "2024-11-05 10:00:60",
    "2024-11-05 10:00:00 ",
    "2024-11-05 10:00:00.5",
)
COMMENTS = (
    "Não chegou, péssimo!",
    "nao chegou\r\nno prazo",
    "ótimo produto 😀 chegou",
    'o\N{COMBINING ACUTE ACCENT}timo, "recomendo" \\',
    "ÓTIMO produto2prazo",
    "NA",
    " ",
    "",
)


def small() -> ShopData:
    """Return a dataset of seven orders, small enough to compute every expected result by hand."""
    return {
        **table(
            "raw_orders",
            "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date "
            "order_estimated_delivery_date",
            (
                "o1",
                "c1",
                "delivered",
                "2018-01-01 23:00:00",
                "2018-01-03 01:00:00",
                "2018-01-10 00:00:00",
            ),
            (
                "o2",
                "c2",
                "delivered",
                "2018-01-15 10:00:00",
                "2018-02-01 09:00:00",
                "2018-01-25 00:00:00",
            ),
            ("o3", "c3", "shipped", "2018-01-20 10:00:00", None, "2018-02-01 00:00:00"),
            (
                "o4",
                "c1",
                "delivered",
                "2018-03-05 08:00:00",
                None,
                "2018-03-20 00:00:00",
            ),
            (
                "o5",
                "c4",
                "delivered",
                "2018-02-10 12:00:00",
                "2018-02-10 06:00:00",
                "2018-02-20 00:00:00",
            ),
            (
                "o6",
                "c9",
                "delivered",
                "2018-03-07 00:00:00",
                "2018-03-12 00:00:00",
                "2018-03-25 00:00:00",
            ),
            (
                "o7",
                "c2",
                "delivered",
                "2018-02-20 00:00:00",
                "2018-02-24 00:00:00",
                "2018-03-10 00:00:00",
            ),
        ),
        **table(
            "raw_customers",
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "u1", "sao paulo", "SP"),
            ("c1", "u1", "sao paulo", "SP"),
            ("c2", "u2", "salvador", "BA"),
            ("c3", "u3", "recife", "PE"),
            ("c4", "u2", "manaus", "AM"),
        ),
        **table(
            "raw_order_items",
            "order_id order_item_id product_id seller_id price freight_value",
            ("o1", 1, "p1", "s1", 100, 10),
            ("o1", 2, "p2", "s2", 50, 5),
            ("o2", 1, "p1", "s1", 80, 8),
            ("o3", 1, "p1", "s1", 70, 7),
            ("o4", 1, "p3", "s2", 40, 4),
            ("o6", 1, "p4", "s1", 20, 2),
            ("o7", 1, "p1", "s2", 60, 6),
        ),
        **table(
            "raw_order_payments",
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("o1", 2, "voucher", 1, 65),
            ("o1", 1, "credit_card", 3, 100),
            ("o2", 1, None, 1, 8),
            ("o2", 2, "boleto", 1, 80),
            ("o4", 1, "credit_card", 1, 44),
            ("o6", 1, "debit_card", 1, None),
            ("o7", 1, "credit_card", 2, 66),
        ),
        **table(
            "raw_order_reviews",
            "review_id order_id review_score review_comment_message review_creation_date",
            ("r1", "o1", 5, "ok", "2018-01-04 00:00:00"),
            ("r2", "o2", 1, None, "2018-02-02 00:00:00"),
            ("r3", "o4", None, 'two\n"lines"', "sem registro"),
        ),
        **table(
            "raw_products",
            "product_id product_category_name",
            ("p1", "beleza_saude"),
            ("p2", "brinquedos"),
            ("p3", "pc_gamer"),
            ("p4", None),
        ),
        **table(
            "raw_category_translation",
            "product_category_name product_category_name_english",
            ("beleza_saude", "health_beauty"),
            ("brinquedos", "toys"),
        ),
        **table(
            "raw_sellers",
            "seller_id seller_city seller_state",
            ("s1", "curitiba", "PR"),
            ("s2", "belem", "PA"),
        ),
    }


def odd(seed: int = 0) -> ShopData:
    """Generate a small edge-case dataset with frequent nulls, duplicates, ties, orphan keys and invalid timestamps."""
    generator = _RowGenerator(Random(seed), orders=160, dirt=0.08)
    shop = generator.shop()
    # Cover the minimum and maximum dates, and a timestamp in the DST gap of the test time zone.
    shop["raw_orders"][1] |= {
        "order_status": "delivered",
        "order_delivered_customer_date": "0001-01-01 00:00:00",
    }
    shop["raw_orders"][2] |= {
        "order_status": "delivered",
        "order_estimated_delivery_date": "9999-12-31 00:00:00",
    }
    shop["raw_orders"][3] |= {
        "order_status": "delivered",
        "order_purchase_timestamp": "2025-03-09 02:30:00",
    }
    return shop | generator.files(shop)


def make_skewed_shop(skewed_columns: dict[str, list[str]], orders: int) -> ShopData:
    """Generate a clean dataset in which one hot key covers a third of the rows in each skewed column.

    `skewed_columns` maps table names to columns. If a table's list is empty, a third of its rows are
    duplicates of a single row.
    """
    generator = _RowGenerator(Random(1), orders, dirt=0)
    shop = generator.shop()
    shop["raw_orders"][1]["order_status"] = "delivered"
    for name, columns in skewed_columns.items():
        if not columns:
            shop[name][0]["order_id"] = generator.id("order_id", 1)
            shop[name] += shop[name][:1] * (len(shop[name]) // 2)
            generator.random.shuffle(shop[name])
        for offset, column in enumerate(columns):
            for row in shop[name][offset::3]:
                row[column] = generator.id(column, 1)
    return shop | generator.files(shop)


class _RowGenerator:
    """Random row generator. `dirt` is the probability of injecting each kind of data quality issue."""

    def __init__(self, rng: Random, orders: int, dirt: float):
        self.random, self.dirt = rng, dirt
        self.counts = {
            "order_id": orders,
            "review_id": orders,
            "customer_id": orders // 2,
            "customer_unique_id": orders // 2,
            "product_id": orders // 6,
            "seller_id": orders // 16,
        }

    def id(self, column: str, index: int) -> str:
        if self.dirt:
            # These IDs sort differently by code point, by UTF-16 code unit and by locale collation.
            return ("a", "B", "é", "\N{FULLWIDTH LATIN SMALL LETTER A}", "😀")[
                index % 5
            ] + str(index)
        return md5(f"{column}{index}".encode()).hexdigest()

    def shop(self) -> ShopData:
        num_orders = self.counts["order_id"]
        orders = [
            self._order(self.id("order_id", index)) for index in range(num_orders)
        ]
        categories = (
            ("casa", "home"),
            ("jardim", "home"),
            ("livros", "books"),
            ("vazio", None),
            ("raro", "rare"),
        )
        return {
            "raw_orders": orders,
            "raw_order_items": self._with_copies(
                [self._item() for _ in range(num_orders * 3)]
            ),
            "raw_order_payments": self._with_copies(
                [self._payment() for _ in range(num_orders * 3 // 2)]
            ),
            "raw_order_reviews": self._with_copies(
                [self._review() for _ in range(num_orders * 3 // 2)]
            ),
            "raw_customers": self._with_copies(
                [self._customer() for _ in range(num_orders * 2 // 3)]
            ),
            "raw_products": [
                self._product(index) for index in range(self.counts["product_id"])
            ],
            "raw_sellers": [
                self._seller(index) for index in range(self.counts["seller_id"])
            ],
            "order_updates": self._with_copies(
                [self._update(index, orders) for index in range(num_orders)]
            ),
            **table(
                "raw_category_translation",
                "product_category_name product_category_name_english",
                *categories,
            ),
        }

    def files(self, shop: ShopData) -> ShopData:
        """Serialize the source tables as CSV landing files.

        If `dirt` is nonzero, inject missing and duplicate keys, plus malformed files and records.
        """
        files = []
        for source, schema in SOURCE_SCHEMAS.items():
            rows = self._with_copies(
                [
                    self._maybe(row, row | {schema.names[0]: "NA"})
                    for row in shop[f"raw_{source}"]
                ]
            )
            files += [
                (source, to_csv_text(source, rows[start : start + 200]))
                for start in range(0, len(rows), 200)
            ]
            if self.dirt:
                malformed_csv = (
                    f'{header(source).upper()}\n\nshort\n{"x," * 9}\nbad,"12,50"'
                )
                files += [
                    (source, malformed_csv),
                    (source, header(source).replace(",", ";")),
                    (source, ""),
                ]
        return landing_files(*files, ("geolocation", "zip\n01000\n"))

    def _maybe(self, value, *dirty_values):
        return (
            self.random.choice(dirty_values or [None])
            if self.random.random() < self.dirt
            else value
        )

    def _one_of(self, *values):
        return self._maybe(self.random.choice(values))

    def _link(self, column: str) -> str:
        """Return a random foreign key, which may have no matching row."""
        return self.id(
            column, self.random.randrange(round(self.counts[column] * (1 + self.dirt)))
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [dict(row) for row in rows if self.random.random() < self.dirt]
        self.random.shuffle(rows)
        return rows

    def _moment(self, days: int = 270) -> datetime:
        return datetime(2025, 5, 20) - timedelta(
            hours=6 * self.random.randrange(days * 4)
        )

    def _time_text(self, timestamp: datetime) -> str | None:
        return self._maybe(self._maybe(str(timestamp), *INVALID_TIMESTAMPS))

    def _amount(self) -> float | None:
        if not self.dirt:
            return self.random.randrange(1, 50_000) / 100
        return self._maybe(
            self._one_of(0.1, 0.2, 19.99, 19.99, 25.0), 0.0, -5.05, 1999.0
        )

    def _order(self, order_id: str) -> dict:
        purchased_at = self._moment()
        statuses = ["delivered"] * 14 + [
            "created",
            "approved",
            "shipped",
            "canceled",
            "unavailable",
        ]

        def offset_from_purchase(min_days: int, max_days: int) -> str | None:
            return self._time_text(
                purchased_at
                + timedelta(hours=6 * self.random.randint(min_days * 4, max_days * 4))
            )

        return {
            "order_id": order_id,
            "customer_id": self._maybe(self._link("customer_id"), None, ""),
            "order_status": self._maybe(
                self.random.choice(statuses), None, "Delivered", "delivered "
            ),
            "order_purchase_timestamp": self._time_text(purchased_at),
            "order_approved_at": offset_from_purchase(0, 1),
            "order_delivered_carrier_date": offset_from_purchase(0, 4),
            "order_delivered_customer_date": offset_from_purchase(-1, 14),
            "order_estimated_delivery_date": offset_from_purchase(8, 12),
        }

    def _update(self, update_id: int, orders: list[dict]) -> dict:
        existing = self.random.choice(orders[: len(orders) // 2])
        updated = self._order(existing["order_id"])
        column = self.random.choice(list(updated))
        order = self.random.choice(
            [
                updated,
                existing | {column: updated[column]},
                self._order(self._link("order_id")),
            ]
        )
        changed_at = self._moment(days=2) + timedelta(
            minutes=self.random.choice([0, 0, 59])
        )
        lag = timedelta(
            seconds=self.random.choice([0, 7, 3600, 3600.5, 3601, 900_000, -0.5])
        )
        return order | {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + lag,
        }

    def _item(self) -> dict:
        return {
            "order_id": self._link("order_id"),
            "order_item_id": self.random.randint(1, 4),
            "product_id": self._maybe(self._link("product_id"), None, ""),
            "seller_id": self._maybe(self._link("seller_id"), None, ""),
            "shipping_limit_date": self._time_text(self._moment()),
            "price": self._amount(),
            "freight_value": self._amount(),
        }

    def _payment(self) -> dict:
        return {
            "order_id": self._link("order_id"),
            "payment_sequential": self._one_of(1, 1, 2),
            "payment_type": self._maybe(
                self._one_of("boleto", "credit_card", "voucher"), "", "Voucher"
            ),
            "payment_installments": self._one_of(1, 3, 10),
            "payment_value": self._amount(),
        }

    def _review(self) -> dict:
        return {
            "review_id": self._link("review_id"),
            "order_id": self._link("order_id"),
            "review_score": self._maybe(self._one_of(1, 1, 2, 3, 4, 5), 0, 6, -1),
            "review_comment_title": self._one_of(None, "bom"),
            "review_comment_message": self._one_of(None, *COMMENTS),
            "review_creation_date": self._time_text(self._moment()),
            "review_answer_timestamp": self._time_text(self._moment(days=150)),
        }

    def _place(self, entity: str) -> dict:
        city = self._maybe(
            self._one_of("são bento", "lagoa"), "", "SAO BENTO", "lagoa / aa", "lagoa "
        )
        return {
            f"{entity}_zip_code_prefix": self._maybe(
                self._one_of("01000", "20500", "99000"), "?"
            ),
            f"{entity}_city": city,
            f"{entity}_state": self._maybe(
                self._one_of("AA", "AA", "BB", "CC"), "", "aa"
            ),
        }

    def _customer(self) -> dict:
        unique_id = self._maybe(self._link("customer_unique_id"))
        return {
            "customer_id": self._link("customer_id"),
            "customer_unique_id": unique_id,
            **self._place("customer"),
        }

    def _seller(self, index: int) -> dict:
        return {"seller_id": self.id("seller_id", index), **self._place("seller")}

    def _product(self, index: int) -> dict:
        return {
            "product_id": self.id("product_id", index),
            "product_category_name": self._one_of(
                "casa", "jardim", "livros", "livros", "vazio", "Casa"
            ),
            "product_weight_g": self._one_of(0, 300, 9000),
        }
