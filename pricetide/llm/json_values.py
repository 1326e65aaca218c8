"""Parsing, schema validation and canonical serialization of the JSON values in tool calls."""

import json
import math
import sys
from collections.abc import Mapping
from typing import Any

from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

# A JSON Schema. True accepts every value; False rejects every value.
Schema = Mapping[str, Any] | bool

_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
_LIMITS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = {
    *(
        "type",
        "enum",
        "anyOf",
        "items",
        "properties",
        "required",
        "additionalProperties",
    ),
    *(keyword for pair in _LIMITS.values() for keyword in pair),
    *("$schema", "title", "description", "default", "examples"),
}


def parse_strict_json(text: str) -> Any:
    """Parse strict JSON, converting whole numbers to integers. Raise ValueError on invalid input."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError(f"{literal} is no finite number")
        return int(value) if value.is_integer() else value

    try:
        value = json.loads(text, parse_float=parse_number, parse_constant=parse_number)
        # Reject lone surrogates, which can be escaped in JSON but not encoded as UTF-8.
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize a parsed value as canonical JSON: sorted keys, no spaces and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def matches_schema(value: Any, schema: Schema) -> bool:
    """Return whether a parsed value is valid against the schema."""
    if isinstance(schema, bool):
        return schema
    value_type = type(value)
    allowed_types = schema.get("type")
    if allowed_types and _TYPES[value_type].isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        return False
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return False
    if not any(
        matches_schema(value, subschema) for subschema in schema.get("anyOf", [True])
    ):
        return False
    if value_type in _LIMITS:
        (min_key, max_key), actual = _LIMITS[value_type], (
            len(value) if value_type in (str, list) else value
        )
        if not schema.get(min_key, actual) <= actual <= schema.get(max_key, actual):
            return False
    if value_type is list:
        return all(matches_schema(item, schema.get("items", True)) for item in value)
    if value_type is dict:
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        return value.keys() >= set(schema.get("required", ())) and all(
            matches_schema(item, properties.get(name, additional_schema))
            for name, item in value.items()
        )
    return True


def check_schema_supported(schema: Schema) -> None:
    """Raise ValueError if the schema uses keywords that `matches_schema` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema_supported(subschema)
