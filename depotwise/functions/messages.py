"""Encode and decode the supplier service's JSON messages."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
)

# Request and response schemas. The service's field names are case-sensitive.
_REQUEST_SCHEMA = "struct<requested_products: array<struct<nomenclatureGuid: string, serialNumber: string>>>"
_RESPONSE_SCHEMA = (
    "array<struct<NomenclatureID: string, SN: string, SupplierID: string>>"
)

# The equivalent schemas with this library's field names.
_KEYS_SCHEMA = "array<struct<product_id: string, serial: string>>"
_RECORDS_SCHEMA = "array<struct<product_id: string, sn: string, supplier_id: string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One sentinel value per schema. The random token keeps it from appearing in a real message.
_SENTINEL_TOKEN = uuid.uuid4().hex
_END_SENTINELS = {
    _REQUEST_SCHEMA: {"requested_products": [{"serialNumber": _SENTINEL_TOKEN}]},
    _RESPONSE_SCHEMA: [{"SN": _SENTINEL_TOKEN}],
}


def encode_request(keys: Column) -> Column:
    """Serialize an array of (product id, serial) structs as a JSON request body."""
    return to_json(struct(keys).cast(_REQUEST_SCHEMA), {"ignoreNullFields": "false"})


def decode_request(request: Column) -> Column:
    """Parse a request body into its distinct (``product_id``, ``serial``) keys.

    Keys with a null field are dropped. A malformed request yields an empty array.
    """
    keys = _parse_json_strict(request, _REQUEST_SCHEMA)["requested_products"].cast(
        _KEYS_SCHEMA
    )
    non_null_keys = F.filter(
        keys, lambda key: key["product_id"].isNotNull() & key["serial"].isNotNull()
    )
    return coalesce(array_distinct(non_null_keys), array().cast(_KEYS_SCHEMA))


def is_success(status: Column) -> Column:
    """Check whether an HTTP status is 2xx. A null status (a timeout) counts as a failure."""
    return status.isNotNull() & status.between(200, 299)


def decode_answer(body: Column) -> Column:
    """Parse a response body into (``product_id``, ``sn``, ``supplier_id``) records.

    Returns null unless the body is a JSON array of objects.
    """
    # Wrapping the result in a one-element array binds it to a lambda variable, so the null check
    # does not parse the JSON a second time.
    parsed = array(_parse_json_strict(body, _RESPONSE_SCHEMA).cast(_RECORDS_SCHEMA))
    return get(F.filter(parsed, lambda records: ~exists(records, isnull)), 0)


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    ``from_json`` alone accepts a single object where an array is expected and ignores trailing
    text. To reject both, the text is wrapped in an array with a sentinel that the input cannot
    forge, and is accepted only if that sentinel is parsed as the second element.
    """
    sentinel = lit(json.dumps(_END_SENTINELS[schema]))
    envelope = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = array(from_json(envelope, f"array<{schema}>", _STRICT_JSON_OPTIONS))

    def has_sentinel(values: Column) -> Column:
        return get(values, 1) == from_json(sentinel, schema)

    return get(get(F.filter(parsed, has_sentinel), 0), 0)
