"""Validate JSON values with column expressions, supporting the subset of JSON Schema used in tool definitions."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)

from roadledger.functions.arrays import bind_once

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_ASSERTION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
# Possible first characters of a serialized value of each JSON type.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return a variant's schema violations as an array of distinct ``path: keyword`` strings.

    A missing value has no violations. Unsupported keywords raise ``ValueError``, so no rule is silently skipped.
    """
    if unsupported := sorted(set(schema) - _ANNOTATION_KEYWORDS - _ASSERTION_KEYWORDS):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(unsupported)}"
        )

    def validate(value: Column) -> Column:
        direct_violations = [
            when(is_violated, f"{path}: {keyword}")
            for keyword, is_violated in _check_keywords(value, schema)
        ]
        nested_violations = [
            coalesce(violations, array())
            for violations in _find_nested_violations(value, schema, path)
        ]
        return array_distinct(
            array_compact(
                concat(
                    array(*direct_violations).cast("array<string>"), *nested_violations
                )
            )
        )

    return bind_once(value, validate)


def _check_keywords(
    value: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[str, Column]]:
    """Yield each keyword with its violation condition, which is null where the keyword does not apply."""
    number = _cast_if_type(value, "number", "double")
    text = _cast_if_type(value, "string", "string")
    items = _cast_if_type(value, "array", "array<variant>")
    property_names = map_keys(_cast_if_type(value, "object", "map<string, variant>"))
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~reduce(or_, (_has_type(value, name) for name in types))
    if "enum" in schema:
        allowed_values = (
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        )
        yield "enum", ~to_json(value).isin(*allowed_values)
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(items)),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        yield f"required {name}", ~array_contains(property_names, name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", exists(
            property_names, lambda name: ~name.isin(*schema.get("properties", ()))
        )


def _find_nested_violations(
    value: Column, schema: Mapping[str, Any], path: str
) -> Iterator[Column]:
    def validate_elements(
        values: Column, subschema: Mapping[str, Any], element_path: str
    ) -> Column:
        return flatten(
            transform(
                values,
                lambda element: find_violations(element, subschema, element_path),
            )
        )

    properties = _cast_if_type(value, "object", "map<string, variant>")
    property_schemas = schema.get("properties", {})
    for name, subschema in property_schemas.items():
        yield find_violations(properties[name], subschema, f"{path}.{name}")
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            map_values(
                map_filter(properties, lambda name, _: ~name.isin(*property_schemas))
            ),
            additional_schema,
            f"{path}.*",
        )
    if "items" in schema:
        yield validate_elements(
            _cast_if_type(value, "array", "array<variant>"),
            schema["items"],
            f"{path}[]",
        )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (
            try_variant_get(value, "$", "double") % 1 == 0
        )
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARACTERS[json_type])


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it has the given JSON type, otherwise return null. A plain cast would coerce "1" to a number."""
    return when(_has_type(value, json_type), try_variant_get(value, "$", spark_type))
