"""Plain-Python versions of the feed rules and merges, to check the Spark jobs against."""

from __future__ import annotations

import json

WHITESPACE = " \t\n\r\f\v"
INT_RANGES = {"int": (-2 ** 31, 2 ** 31 - 1), "bigint": (-2 ** 63, 2 ** 63 - 1)}
CUSTOMER = {"customer_id": "bigint", "name": {"first_name": "string", "last_name": "string"},
            "email": "string", "contact_no": "bigint", "address": "string", "age": "int",
            "gender_id": "int"}
PRODUCT = {"product": {"product_id": "bigint", "size_id": "int", "color": "string"},
           "product_name": "string", "brand": "string", "material": "string", "price": "double",
           "quantity": "int", "availability_status": "int"}
ORDER = {"order_id": "bigint", "customer": CUSTOMER, "payment_id": "bigint",
         "order_items": [{"product_specs": PRODUCT, "quantity": "int", "order_status_id": "int"}]}
KINDS = {"customers": CUSTOMER, "products": PRODUCT, "orders": ORDER}


def fits(value, shape) -> bool:
    if isinstance(shape, dict):
        return isinstance(value, dict) and all(k in value and fits(value[k], s) for k, s in shape.items())
    if isinstance(shape, list):
        return isinstance(value, list) and all(fits(v, shape[0]) for v in value)
    if shape == "string":
        return value is None or isinstance(value, str)
    if shape in INT_RANGES:
        low, high = INT_RANGES[shape]
        return isinstance(value, int) and not isinstance(value, bool) and low <= value <= high
    if shape == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    raise ValueError(shape)


def classify(value: str, kind: str):
    """('blank' | 'valid' | 'invalid', parsed object or None)."""
    text = value.strip(WHITESPACE)
    if not text:
        return "blank", None
    if not text.startswith("{"):
        return "invalid", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "invalid", None
    if kind == "orders" and isinstance(obj, dict) and obj.get("order_items") is None:
        obj["order_items"] = []
    return ("valid", obj) if fits(obj, KINDS[kind]) else ("invalid", None)


def latest_per_key(rows, key):
    """rows: (arrived_at, source_file, line_no, obj); the latest arrival per key wins."""
    best = {}
    for arrived, source, line_no, obj in rows:
        k = key(obj)
        if k not in best or (arrived, source, line_no) > best[k][0]:
            best[k] = ((arrived, source, line_no), obj)
    return {k: v[1] for k, v in best.items()}
