"""Test supplier propagation through delivery lots against a brute-force reference."""

from __future__ import annotations

import pytest

from depotwise.definitions import load_sql_definition
from depotwise.plans.suppliers import supplier_propagation
from depotwise.settings import UNSET_KEY
from tests import brute_force
from tests.compare import to_multiset, fetch_sql_rows


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_supplier_propagation_matches_brute_force(spark, request, data):
    source = request.getfixturevalue(data)
    suppliers_by_serial = {}
    for *_, sn, supplier in fetch_sql_rows(
        load_sql_definition("supplier_reply_decode"), source
    ):
        if None not in (sn, supplier):
            suppliers_by_serial.setdefault(sn.lower(), []).append(supplier)

    lines = fetch_sql_rows(
        f"SELECT item_key, lot_id, sn FROM defect_line WHERE item_key <> '{UNSET_KEY}'",
        source,
    )
    suppliers_by_item = {}
    for item_key, _, sn in lines:
        if sn is not None and sn.lower() in suppliers_by_serial:
            suppliers_by_item.setdefault(item_key, []).extend(
                suppliers_by_serial[sn.lower()]
            )
    seed_suppliers = {
        item_key: min(suppliers) for item_key, suppliers in suppliers_by_item.items()
    }

    expected = brute_force.propagate([line[:2] for line in lines], seed_suppliers)
    assert to_multiset(supplier_propagation(spark, source)) == to_multiset(expected)
