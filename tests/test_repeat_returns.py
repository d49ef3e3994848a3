"""Tests for repeat-return detection and the pre-filtering of its join inputs."""

from __future__ import annotations

from datetime import datetime

from depotwise.operators.joins import lookup_join
from depotwise.plans import items, serials
from tests.builders import table
from tests.compare import to_multiset

DAYS = {day: datetime(2023, 1, day) for day in (1, 4, 9)}


def make_tables(spark, lines, products):
    """Build source tables from (day, item, serial) lines and (item, product) stock rows.

    Every document header is duplicated.
    """
    headers = [(f"d{day}", None, "assess", time, 1, None) for day, time in DAYS.items()]
    headers.append(("d2", None, "approve", datetime(2023, 1, 2), 1, None))
    rows = {
        "defect_doc": 2 * headers,
        "defect_line": [(day and f"d{day}", item, sn, None) for day, item, sn in lines],
        "stock": [
            {"item_key": item, "product_id": product} for item, product in products
        ],
    }
    return {name: table(spark, name, rows[name]) for name in rows}


def test_joins_only_lines_and_products_with_shared_serials(spark, monkeypatch):
    join_input_counts = {}

    def count_and_join(df, lookup, on):
        join_input_counts[on] = df.count(), lookup.count()
        return lookup_join(df, lookup, on)

    for module in (items, serials):
        monkeypatch.setattr(module, "lookup_join", count_and_join)
    lines = [(1, "a", "came-back"), (4, "b", "came-back")]
    lines += [
        (day, f"item-{n}", f"only-once-{n}") for n in range(50) for day in (1, 2, 4)
    ]
    tables = make_tables(spark, lines, [(item, "p") for _, item, _ in lines])
    result_df = serials.repeat_returns(spark, tables)
    assert to_multiset(result_df) == to_multiset(
        [("p", "came-back", 2, DAYS[1], DAYS[4], 3)]
    )
    assert join_input_counts == {"doc_id": (2, len(DAYS)), "item_key": (2, 2)}


def test_nulls_duplicates_and_false_matches_are_not_repeat_returns(spark):
    lines = [
        *((1, "a", " ЁЖ-000001\t"), (4, "a", "ёж-000001"), (9, "", "Ёж-000001\u00a0")),
        *((1, "a", "null-item"), (4, None, "null-item")),
        *((1, "a", "null-document"), (None, "b", "null-document")),
        *((1, "a", "null-product"), (4, "unnamed", "null-product")),
        *((1, "a", "other-product"), (4, "other", "other-product")),
        *((1, "a", "never-stocked"), (4, "unknown", "never-stocked")),
        *((1, "a", "only-approved"), (2, "b", "only-approved")),
        *((1, item, sn) for item in "ab" for sn in (None, "", "   short   ")),
    ]
    products = [("a", "p"), ("a", "q"), ("a", None), ("b", "p"), ("", "p"), (None, "p")]
    products += [("unnamed", None), ("other", "q")]
    result_df = serials.repeat_returns(
        spark, make_tables(spark, 2 * lines, 2 * products)
    )
    assert to_multiset(result_df) == to_multiset(
        [("p", "ёж-000001", 2, DAYS[1], DAYS[9], 8)]
    )
    assert serials.repeat_returns(spark, make_tables(spark, [], products)).isEmpty()
