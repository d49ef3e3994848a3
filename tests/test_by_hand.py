"""Report tests on a minimal retail dataset with hand-computed expected rows.

Branch ONE has kettles ``a`` and ``b`` in stock; kettle ``z`` has a net balance of zero. The closed
branch TWO has lamp ``c``, which has no documents. The malformed file is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date
from functools import partial
from uuid import UUID

import pytest

from depotwise.drilldown import documents
from depotwise.plans import (
    serials,
    stock_audits,
    suppliers,
)
from depotwise.settings import CURRENT_PERIOD as NOW
from tests.builders import make_response_body, at, table, write_tables
from tests.compare import to_multiset, run_checks_concurrently

ONE, TWO, KETTLE, FIRST, SECOND = (str(UUID(int=n)) for n in range(1, 6))
JAN, FEB = at("2023-01-01"), at("2023-02-01")
DEC_20 = at("2022-12-20 10:00")
DEC_22 = at("2022-12-22 10:00")
JAN_10, JAN_12, JAN_14, JAN_30 = (
    at(f"2023-01-{day} 10:00") for day in (10, 12, 14, 30)
)


def _make_supplier_call(
    object_id: int, timestamp, requested_serials: list[str], *records: tuple
) -> tuple:
    keys = [
        {"nomenclatureGuid": KETTLE, "serialNumber": serial}
        for serial in requested_serials
    ]
    body = make_response_body(*((KETTLE, *record) for record in records))
    return (
        object_id,
        "supplier",
        timestamp,
        200,
        json.dumps({"requested_products": keys}),
        body,
    )


RESTATEMENT_CSV = (
    "period;branch_id;status_id;product_id;item_key;warehouse_id;qty;amount\n"
    + "".join(
        f"{FEB};{ONE};defective;{KETTLE};{item};w;1;{amount}\n"
        for item, amount in (("a", 100), ("b", 70))
    )
)
KETTLE_STOCK = [
    (NOW, "a", 100, 1),
    (NOW, "b", 50, 1),
    (NOW, "z", 5, 1),
    (NOW, "z", -5, -1),
]
KETTLE_STOCK += [
    (JAN, "a", 100, 1),
    (JAN, "z", 5, 1),
    (FEB, "a", 100, 1),
    (FEB, "b", 50, 1),
]
BASE_TABLES = {
    "territory": [{"id2": 790, "id3": 1, "id4": 10}, {"id2": 5, "id3": 2, "id4": 20}],
    "geo_region": [(1, "North")],
    "city": [(1, "A", 1, None), (2, "B", 9, None)],
    "branch": [
        (1, "Open", 1, UUID(ONE).bytes, 10, 1, 2023010500, None, "", "", 0, 100, 0),
        (2, "Shut", 2, UUID(TWO).bytes, 20, 1, 20221201, 20230219, "", "", 0, 50, 0),
        {
            "id": 3,
            "name": " x;",
            "territory_id": 10,
            "city_id": 2,
            "date_open_id": 20230230,
        },
        {"id": 4, "territory_id": 99},
    ],
    "product": [(KETTLE, "Kettle", "0000007"), *[("lamp", "Lamp", "12345678")] * 2],
    "warehouse": [("w", "Main")],
    "stock": [
        *(
            (period, ONE, "defective", KETTLE, item, "w", *measures)
            for period, item, *measures in KETTLE_STOCK
        ),
        (NOW, TWO, "repair", "lamp", "c", "gone", 30, 1),
    ],
    "receipt_doc": [("r1", "intake", DEC_20, DEC_20), ("r2", "intake", JAN_10, JAN_10)],
    "receipt_line": [("r1", "a"), ("r1", "a"), ("r1", "z"), ("r2", "b"), ("lost", "c")],
    "defect_doc": [
        ("d1", "001", "assess", DEC_22, 1, DEC_22),
        *[("d2", "002", "approve", JAN_30, 1, at("2023-02-03"))] * 2,
        ("d3", "003", "assess", JAN_14, 1, JAN_14),
        ("d4", "004", "assess", JAN_14, 0, JAN_14),
        ("d5", "005", "assess", JAN_12, 1, at("2023-02-02")),
    ],
    "defect_line": [
        ("d1", "a", "SERIAL-001", "lot"),
        ("d1", "z", "serial-001", "lot"),
        ("d2", "a", "serial-002", "lot"),
        *((doc_id, "b", "serial-003", "lot") for doc_id in ("d3", "d4", "d5")),
        ("lost", "c", "SERIAL-001", None),
    ],
    "landed_object": [
        *[
            _make_supplier_call(
                1, JAN, ["serial-001", "serial-003"], ("serial-001", FIRST)
            )
        ]
        * 2,
        _make_supplier_call(
            2,
            FEB,
            ["serial-002", "serial-003"],
            ("serial-002", FIRST),
            ("SERIAL-001", SECOND),
            ("SERIAL-003", SECOND),
        ),
        (3, "stock", FEB, None, None, RESTATEMENT_CSV),
        (
            4,
            "product",
            FEB,
            None,
            None,
            'product_id;name;comment\np;24" tv;x\np;ok;x\np;ok;x\n',
        ),
        (5, "defect_doc", FEB, None, None, None),
    ],
}


def make_report_case(
    report, *expected_rows: tuple, columns: str = "*", **report_kwargs
):
    """Build a pytest case for a report's expected rows, optionally limited to ``columns``."""
    return pytest.param(
        partial(report, **report_kwargs),
        columns.split(),
        expected_rows,
        id=report.__name__,
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("chain"), BASE_TABLES)

    def run_report(report, columns, expected):
        rows = report(spark, source).select(columns).collect()
        return to_multiset(
            [round(v, 3) if isinstance(v, float) else v for v in row] for row in rows
        )

    yield from run_checks_concurrently(request, run_report)


def test_reconciliation_handles_tied_movements_and_negative_balances(spark):
    headers = [(op, op, JAN, None) for op in ("intake", "return", "writeoff")]
    lines = [
        ("intake", "back"),
        ("return", "back"),
        ("return", "off"),
        ("writeoff", "off"),
    ]
    qty_by_item = {"back": 2, "off": 1, "short": -1, "settled": 0}
    source = {
        "receipt_doc": table(
            spark, "receipt_doc", [*headers, ("moved", "transfer", FEB, None)]
        ),
        "receipt_line": table(
            spark, "receipt_line", [*lines, ("moved", "off"), ("return", "settled")]
        ),
        "stock": table(
            spark,
            "stock",
            [{"period": NOW, "item_key": k, "qty": n} for k, n in qty_by_item.items()],
        ),
    }
    assert to_multiset(
        stock_audits.stock_document_reconciliation(spark, source)
    ) == to_multiset(
        [
            ("back", "not_released", 2, 0, "return", JAN),
            ("off", "not_released", 1, 0, "writeoff", JAN),
            ("short", "negative", -1, 0, None, None),
        ]
    )


def test_unit_cost_outliers_round_half_up_and_use_lower_median(spark):
    positions = [
        ("p", 1, 8),
        ("p", 4, 2),
        ("p", 2, 1),
        ("p", 5, 1),
        ("p", 20, 1),
        ("p", 2001, 100),
    ]
    positions += [("few", 1, 1), ("few", 500, 1), ("few", 0, 1), ("few", 1, None)]
    rows = [
        (NOW, None, "", product, str(n), "", *measures)
        for n, (product, *measures) in enumerate(positions)
    ]
    result = stock_audits.unit_cost_outliers(
        spark, {"stock": table(spark, "stock", rows)}
    )
    assert [
        (str(r.unit_cost), *r[-3:]) for r in result.orderBy("item_key").collect()
    ] == [
        ("0.13", 2, 6, True),
        ("2.00", 2, 6, False),
        ("2.00", 2, 6, False),
        ("5.00", 2, 6, False),
        ("20.00", 2, 6, False),
        ("20.01", 2, 6, True),
        ("1.00", 1, 2, False),
        ("500.00", 1, 2, False),
    ]
