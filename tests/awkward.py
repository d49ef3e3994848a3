"""Random source tables with low-cardinality columns, rich in ties, nulls, duplicates and edge cases.

All data is synthetic, including the malformed CSV and JSON payloads.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import timedelta
from decimal import Decimal

from depotwise.settings import CENTRAL_DEPOT, CURRENT_PERIOD, UNSET_KEY
from tests.builders import make_response_body, at

BRANCHES = [
    CENTRAL_DEPOT.branch_id,
    *(str(uuid.UUID(int=n << 100 | n)) for n in range(1, 5)),
]
PRODUCTS = [*(str(uuid.UUID(int=0xABC + n)) for n in range(4)), "no-guid"]
SUPPLIERS = [str(uuid.UUID(int=0x500 + n)) for n in range(3)]
ITEMS = [*(f"item-{n}" for n in range(60)), "", "ёж", *[UNSET_KEY] * 3]
TIMES = [
    at(text)
    for text in (
        "2001-01-01 00:00:00",
        "2021-03-14 02:30:00",
        "2021-12-31 23:59:59.999999",
        "2022-01-01 00:00:00",
        "2022-10-31 12:00:00",
        "2022-11-30 12:00:00",
        "2022-12-01 00:00:00",
        "2023-01-01 00:00:00",
        "2023-01-15 06:00:00",
        "2023-01-30 00:30:00",
        "2023-02-01 00:00:00",
        "2023-02-02 00:00:00",
        "2023-02-28 23:59:59",
        "2024-02-29 08:00:00",
    )
]
PERIODS = [
    *(
        at(f"{month}-01")
        for month in ("2021-04", "2022-12", "2023-01", "2023-02", "2023-03")
    ),
    at("2023-01-15 12:00"),
    at("4000-01-01"),
    *[CURRENT_PERIOD] * 6,
]
TEXTS = [
    "Мышь K1",
    "",
    "NA",
    "null",
    "\\N",
    " a;b ",
    'q"x',
    "a\r\nb\nc\rd",
    "007",
    "\t😀 ",
    "я" * 151,
]
SERIALS = [
    *(
        "ABC1234567",
        "abc1234567",
        " ABC1234567 ",
        "ABC1234568",
        "ABC123456",
        "ABC1234576",
    ),
    *(
        "ЁЖ-00000001",
        "ЕЖ-00000001",
        "X" * 70 + "1",
        "X" * 70 + "2",
        'S"N;\\\n1234',
        "б/н",
        "",
    ),
    *(f"UNIT{n * 37:06d}" for n in range(40)),
]
DATE_KEYS = [
    20100101,
    20210301,
    2022013199,
    20220228,
    20230301,
    29991231,
    0,
    -1,
    202201,
    20220230,
]
AREAS = [0.0, 41.5, 474.2, 6617.3, -1.0, math.inf, math.nan]

# The columns of each CSV feed, mapped to (valid values, malformed values).
FEEDS = {
    "stock": {
        "period": (
            ["2023-01-01 00:00:00", "2022-12-01 00:00:00"],
            ["2023-02-30 00:00:00", "2023-01-01"],
        ),
        "branch_id": (BRANCHES[:2], []),
        "status_id": (["defective"], []),
        "product_id": (PRODUCTS[:1], []),
        "item_key": (ITEMS[:2], []),
        "warehouse_id": (["w0"], []),
        "amount": (
            ["10.00", "-12.500", "0007"],
            ["1 250,40", "1.005", "1" * 17, " 1", "1."],
        ),
        "qty": (["1.000", "0.5"], ["nan", "1e3", ".5"]),
    },
    "defect_doc": {
        "doc_id": (["d1", "d2", "D1", "new"], []),
        "number": (["007", "12"], []),
        "op": (["assess", *TEXTS[:8]], []),
        "ts": (
            ["2023-01-31 14:05:09"],
            ["2023-01-31 24:00:00", "2023-01-31 14:05:09\n"],
        ),
        "posted": (["1", "1.0", "-2147483648"], ["0.5", "2147483648", "+1"]),
    },
    "product": {
        "product_id": (PRODUCTS[:3], []),
        "name": (TEXTS, []),
        "code": (["007"], []),
    },
}


class RandomDataGenerator(random.Random):
    def pick(self, values: list, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def rows(self, count: int, **columns: list) -> list[dict]:
        return [
            {name: self.pick(values) for name, values in columns.items()}
            for _ in range(count)
        ]

    def keyed(self, key: str, ids, **columns: list) -> list[dict]:
        return [{key: value, **self.rows(1, **columns)[0]} for value in ids]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 4)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_location_tables(rng),
        **_generate_inventory_tables(rng),
        **_generate_document_tables(rng),
        "landed_object": _generate_landed_objects(rng),
    }


def _generate_location_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    binary_ids = [*(uuid.UUID(guid).bytes for guid in BRANCHES), b"", b"short"]
    text_columns = {
        f"{prefix}{level}": TEXTS for prefix in ("name", "code") for level in (2, 3, 4)
    }
    return {
        "territory": rng.rows(
            14, id2=[790, 993, 5], id3=[1, 2], id4=list(range(9)), **text_columns
        ),
        "geo_region": rng.keyed("id", range(4), name=TEXTS),
        "city": rng.keyed(
            "id", range(8), name=TEXTS, region_id=[0, 1, 2, 9], source_id=binary_ids
        ),
        "branch": rng.keyed(
            "id",
            [*range(150), 2**40],
            name=TEXTS,
            code=[Decimal(7), Decimal("9" * 18)],
            source_id=binary_ids,
            territory_id=list(range(-1, 9)),
            city_id=list(range(-1, 8)),
            date_open_id=DATE_KEYS,
            date_close_id=DATE_KEYS + [None] * 5,
            type=TEXTS,
            format=TEXTS,
            total_area=AREAS,
            sales_area=AREAS,
            rental_rate=AREAS,
        ),
    }


def _generate_inventory_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    warehouse_ids = [f"w{n}" for n in range(6)]
    stock_rows = rng.rows(
        700,
        period=PERIODS,
        branch_id=BRANCHES + BRANCHES[:1] * 3,
        status_id=["defective", "defective", "repair"],
        product_id=[*PRODUCTS, PRODUCTS[0].upper(), PRODUCTS[0] + "\n"],
        item_key=ITEMS,
        warehouse_id=[*warehouse_ids, ""],
        amount=[Decimal(text) for text in ("10.00", "-12.50", "0.01", "9" * 16)],
        qty=[Decimal(text) for text in ("1", "1", "-1", "0", "0.001")],
    )
    warehouse_rows = rng.keyed(
        "warehouse_id", warehouse_ids, name=["Склад", "Без склада", "с" * 81]
    )
    return {
        "stock": rng.with_copies(stock_rows),
        "product": rng.with_copies(
            rng.keyed("product_id", PRODUCTS, name=TEXTS, code=TEXTS)
        ),
        "warehouse": rng.with_copies(warehouse_rows),
    }


def _generate_document_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    receipt_ids = [f"r{n}" for n in range(40)]
    defect_ids = [f"d{n}" for n in range(90)]
    tables = {
        "receipt_doc": rng.keyed(
            "doc_id",
            receipt_ids[2:],
            op=["intake"] * 3 + ["return"],
            ts=TIMES[:-2],
            loaded_at=TIMES,
        ),
        "receipt_line": rng.keyed(
            "doc_id", rng.choices(receipt_ids, k=130), item_key=ITEMS
        ),
        "defect_doc": rng.keyed(
            "doc_id",
            defect_ids[2:],
            number=TEXTS,
            op=["assess", "approve"] * 3 + ["close", "repair"],
            ts=TIMES,
            posted=[1, 1, 1, 1, 0, 2],
            loaded_at=TIMES,
        ),
        "defect_line": rng.keyed(
            "doc_id",
            rng.choices(defect_ids, k=350),
            item_key=ITEMS,
            sn=SERIALS + [None] * 20,
            lot_id=[f"lot{n}" for n in range(60)] + [None] * 150,
        ),
    }
    return {name: rng.with_copies(rows) for name, rows in tables.items()}


def _generate_landed_objects(rng: RandomDataGenerator) -> list[dict]:
    objects = [
        {
            "feed": feed,
            "landed_at": rng.choice(TIMES[4:]),
            "body": _generate_csv_body(rng, columns),
        }
        for feed, columns in FEEDS.items()
        for _ in range(30)
    ]
    landed_at = at("2022-10-31 23:52:00")
    for _ in range(50):
        landed_at += timedelta(
            seconds=rng.choice([0, 1, 5.999999, 6, 7, 60, 60.000001])
        )
        objects.append(
            {"feed": "supplier", "landed_at": landed_at, **_generate_supplier_call(rng)}
        )
    objects.append(
        {"feed": "other", "landed_at": landed_at, "status": 200, "body": "[{}]"}
    )
    return rng.with_copies(
        [{"object_id": n, **row} for n, row in enumerate(objects, -1)]
    )


def _generate_csv_body(
    rng: RandomDataGenerator, columns: dict[str, tuple[list, list]]
) -> str | None:
    header = list(columns)
    header = rng.choice(
        [header, header, header[::-1], header[1:], [*header, "comment"]]
    )

    def generate_field(name: str) -> str:
        valid, malformed = columns.get(name, (TEXTS, []))
        text = rng.pick(malformed if malformed and rng.random() < 0.06 else valid) or ""
        needs_quotes = set(text) & set(';"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [";".join(map(generate_field, header)) for _ in range(rng.randrange(5))]
    if rng.random() < 0.3:
        delimiters = ";" * (len(header) - 1)
        malformed_lines = [
            "",
            "",
            "ragged",
            f"{delimiters};",
            f'"unclosed{delimiters}',
            f'"a"b{delimiters}',
        ]
        lines.insert(rng.randint(0, len(lines)), rng.choice(malformed_lines))
    newline = rng.choice(["\n", "\r\n"])
    body = newline.join([";".join(header), *lines])
    return rng.choice([body, newline + body, *[body + newline] * 10, "", None])


def _generate_supplier_call(rng: RandomDataGenerator) -> dict:
    keys = [
        (rng.pick(PRODUCTS), rng.pick([s.lower() for s in SERIALS[:20]]))
        for _ in range(6)
    ]
    requested_products = [
        {"nomenclatureGuid": product, "serialNumber": sn}
        for product, sn in keys + keys[:1]
    ]
    request = json.dumps({"requested_products": requested_products})
    body = make_response_body(
        *(
            (
                product,
                rng.choice([sn, sn, sn and sn.upper()]),
                rng.pick([*SUPPLIERS, "x"]),
            )
            for product, sn in rng.choices(keys, k=4)
        )
    )
    malformed_bodies = [
        body[:-3],
        f"{body} x",
        f"{body[:-1]}, 5]",
        f"{body[:-1]}, null]",
        "[{'SN': 'a'}]",
    ]
    edge_case_bodies = [
        " [ ] ",
        '{"SN": "a"}',
        '[{"sn": "a", "SN": 12, "More": {"a": [1]}}, {}]',
        "",
        None,
    ]
    return {
        "status": rng.pick([200] * 12 + [204, 299, 300, 429, 500]),
        "request": rng.pick([request] * 6 + [request[:-3], "{}"]),
        "body": rng.choice([body] * 15 + malformed_bodies + edge_case_bodies),
    }
