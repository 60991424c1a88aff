"""Category codes of sales reports, with every expected code written out."""

from __future__ import annotations

import pytest

from tabforge.queries import encoding
from tabforge.sources.tables import OUTLET_SALES

FAT = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular", "Low Fat": "Low Fat", "Regular": "Regular",
       " Low Fat": " Low Fat", "LOW FAT": "LOW FAT", "Regular ": "Regular ", "REG": "REG", None: None}
SIZES = {"Small": 0, "Medium": 1, "High": 2, "small": None, None: None}
TIERS = {"Tier 1": 0, "Tier 2": 1, "Tier 3": 2, "Tier 4": None, None: None}
TYPES = {"Grocery Store": 0, "Supermarket Type1": 1, "Supermarket Type2": 2, "Supermarket Type3": 3, "Kiosk": None}
GROUPS = {"Fruits and Vegetables": 0, "Snack Foods": 0, "Frozen Foods": 0, "Dairy": 0, "Baking Goods": 0, "Canned": 0,
          "Meat": 0, "Soft Drinks": 0, "Breads": 0, "Hard Drinks": 0, "Starchy Foods": 0, "Breakfast": 0, "Seafood": 0,
          "Household": 1, "Health and Hygiene": 1, "Others": 2, "dairy": None, None: None}


@pytest.mark.parametrize("query, column, result, codes", [
    (encoding.recode_values, "item_fat_content", "item_fat_content", FAT),
    (encoding.encode_ordinal, "outlet_size", "size_code", SIZES),
    (encoding.encode_ordinal, "outlet_location_type", "tier_code", TIERS),
    (encoding.encode_ordinal, "outlet_type", "type_code", TYPES),
    (encoding.collapse_categories, "item_type", "item_type_code", GROUPS),
])
def test_codes(spark, scratch, query, column, result, codes):
    rows = [tuple({"report_id": i, column: value}.get(f.name) for f in OUTLET_SALES.fields)
            for i, value in enumerate(codes)]
    spark.createDataFrame(rows, OUTLET_SALES).write.parquet(f"{scratch}/outlet_sales.parquet")
    found = {r.report_id: r[result] for r in query(spark, scratch).collect()}
    assert [found[i] for i in range(len(codes))] == list(codes.values())
