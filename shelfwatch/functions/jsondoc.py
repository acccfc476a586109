"""Strict JSON decoding of feed payloads, JVM-side, with Spark's VARIANT type.

A payload is accepted as JSON exactly when the producers' own decoder would accept it: strict
UTF-8 holding one JSON value with only JSON white space (space, tab, CR, LF) around it; ``NaN``,
``Infinity`` and ``-Infinity`` are allowed as values; a repeated key keeps its last value
(``spark.sql.variant.allowDuplicateKeys``).

Spark's ``try_parse_json`` stops after the first value and ignores what follows, so the payload is
parsed inside a two-element array ``[payload,0]``: any trailing text either breaks the array or
changes its length or second element. Only text with a closing bracket of its own could end the array
early; such payloads must also parse as the value of an object, which no trailing text passes too. Non-finite number tokens, which ``try_parse_json`` refuses,
are rewritten to an empty array on a second attempt made only for payloads the first one refused;
an empty array fails every field type check, as a non-finite number must.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.timeparse import iso_event_time

# A non-finite number and what stands before it since the last one. Strings are passed over whole, so such a word inside a text stays.
_NON_FINITE = r'''(?s)\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!Infinity))*+)(?:-?Infinity|NaN)'''


def _single_value(text: Column) -> Column:
    """The value of ``text`` when it holds exactly one JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    alone = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when((second == F.lit("0")) & third.isNull() & alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def payload_text(value: Column) -> Column:
    """The payload bytes as text (no validation)."""
    return value.cast("string")


def is_strict_utf8(value: Column) -> Column:
    """True when the payload bytes are well-formed UTF-8 (no surrogates, no overlongs)."""
    return F.is_valid_utf8(payload_text(value))


def strict_json(value: Column, non_finite: str = "[]") -> Column:
    """Parse payload bytes into a VARIANT; SQL NULL when the payload is not exactly one JSON value.

    The result may be a variant null (the payload was the JSON literal ``null``). Non-finite numbers are read as ``non_finite``.
    """
    text = payload_text(value)
    first = _single_value(text)
    rewritten = F.regexp_replace(text, _NON_FINITE, f"$1{non_finite}")
    second = _single_value(rewritten)
    return F.when(is_strict_utf8(value), F.coalesce(first, second))


def object_fields(v: Column, keys: list[str]) -> Column:
    """View a VARIANT as an object with the given keys.

    NULL when ``v`` is not a JSON object; otherwise a struct whose field is SQL NULL when the key
    is absent and a VARIANT (possibly a variant null) when it is present.
    """
    ddl = ", ".join(f"`{k}`: variant" for k in keys)
    return F.try_variant_get(v, "$", f"struct<{ddl}>")


# --- typed document fields --------------------------------------------------------------------

@dataclass(frozen=True)
class Field:
    key: str          # key in the document
    column: str       # column name in the table
    kind: str         # 'text' | 'integer' | 'money' | 'event_time'


# Order documents: keys in the order the loader checks them, with their table column and kind.
ORDER_FIELDS = (
    Field("_id", "id", "text"),
    Field("order_id", "order_id", "text"),
    Field("product_id", "product_id", "text"),
    Field("product_name", "product_name", "text"),
    Field("category", "category", "text"),
    Field("quantity", "quantity", "integer"),
    Field("price", "price", "money"),
    Field("customer_id", "customer_id", "text"),
    Field("channel", "channel", "text"),
    Field("order_status", "order_status", "text"),
    Field("timestamp", "timestamp", "event_time"),
)

# Inventory documents, likewise.
INVENTORY_FIELDS = (
    Field("_id", "id", "text"),
    Field("inventory_id", "inventory_id", "text"),
    Field("product_id", "product_id", "text"),
    Field("product_name", "product_name", "text"),
    Field("category", "category", "text"),
    Field("quantity_before", "quantity_before", "integer"),
    Field("quantity_after", "quantity_after", "integer"),
    Field("movement_type", "movement_type", "text"),
    Field("timestamp", "timestamp", "event_time"),
)

FIELDS_BY_ENTITY = {"orders": ORDER_FIELDS, "inventory": INVENTORY_FIELDS}

# Money is stored as DECIMAL(12,2); JSON numbers are rounded half-up to cents on the way in.
MONEY_TYPE = "decimal(12,2)"
MONEY_LIMIT = 10_000_000_000


def _is_null_or(kind_ok: Column, v: Column) -> Column:
    return F.is_variant_null(v) | kind_ok


def typed_value(field: Field, v: Column) -> tuple[Column, Column]:
    """(value, ok) for a present document value ``v``.

    ``ok`` is false when the JSON type does not fit the column: text must be a JSON string,
    integers a JSON integer within 64 bits (not a fraction, boolean or string), money a finite
    number under 10^10 in magnitude, event time an ISO-8601 string. JSON null fits every kind.
    """
    jtype = F.schema_of_variant(v)
    if field.kind == "text":
        value = F.try_variant_get(v, "$", "string")
        ok = _is_null_or(jtype == F.lit("STRING"), v)
    elif field.kind == "integer":
        value = F.try_variant_get(v, "$", "bigint")
        ok = _is_null_or((jtype == F.lit("BIGINT")) & value.isNotNull(), v)
    elif field.kind == "money":
        as_double = F.try_variant_get(v, "$", "double")
        value = F.try_variant_get(v, "$", MONEY_TYPE)
        numeric = (jtype == F.lit("BIGINT")) | (jtype == F.lit("DOUBLE")) | jtype.startswith("DECIMAL")
        finite = (F.abs(as_double) < F.lit(float(MONEY_LIMIT))) & value.isNotNull()
        ok = _is_null_or(numeric & finite, v)
    elif field.kind == "event_time":
        value = F.try_variant_get(v, "$", "string")
        ok = _is_null_or((jtype == F.lit("STRING")) & iso_event_time(value).isNotNull(), v)
    else:
        raise ValueError(field.kind)
    return value, ok


def document_keys(fields, id_keys=("_id",)) -> list[str]:
    """Keys to read from a document: the fields' keys with the id looked up under ``id_keys``."""
    return list(dict.fromkeys([f.key for f in fields[1:]] + list(id_keys)))


def document_view(doc: Column, fields, id_keys=("_id",)) -> Column:
    """The document as a struct of its keys' VARIANTs (see :func:`object_fields`)."""
    return object_fields(doc, document_keys(fields, id_keys))


def view_checks(view: Column, fields, id_keys=("_id",)) -> tuple[Column, Column, Column, dict[str, Column]]:
    """Check a document view (from :func:`document_view`) against ``fields``.

    Returns ``(is_object, missing_reason, type_reason, values)``: whether the document is a JSON
    object, 'missing:KEY' for the first absent key in field order, 'bad_type:KEY' for the first
    key whose type does not fit, and the typed values by column name. The first field (the
    document id) is read from the first of ``id_keys`` present in the document.
    """
    first = fields[0]
    present = {f.key: view[f.key] for f in fields[1:]}
    present[first.key] = F.coalesce(*[view[k] for k in id_keys])
    missing = F.coalesce(*[F.when(present[f.key].isNull(), F.lit(f"missing:{f.key}")) for f in fields])
    values: dict[str, Column] = {}
    bad = []
    for f in fields:
        value, ok = typed_value(f, present[f.key])
        values[f.column] = value
        bad.append(F.when(~ok, F.lit(f"bad_type:{f.key}")))
    return view.isNotNull(), missing, F.coalesce(*bad), values
