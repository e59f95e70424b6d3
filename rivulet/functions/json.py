"""Strict decoding and encoding of JSON messages.

A message decodes when its value is one complete JSON object, with nothing but
JSON white space around it, and its present fields fit their declared types.
Field names match exactly; unknown fields are ignored, repeated ones included;
missing fields and JSON null give null. A number sent for a text field, a
quoted number or a fraction sent for a numeric field, and values that are null,
empty, truncated or not an object make the message undecodable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT = "_corrupt_record"
_TEXT_TYPES = ("STRING", "VOID")
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class JsonShape:
    """A fixed message schema: ``(field name, Spark DDL type)`` pairs."""

    fields: tuple[tuple[str, str], ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.fields)

    def decode(self, value: Column) -> tuple[Column, Column]:
        """Return ``(record, ok)``: the decoded struct and whether it decoded."""
        parsed = F.from_json(value, self.ddl + f", `{_CORRUPT}` string", _STRICT)
        members = F.map_entries(F.from_json(value, "map<string,variant>", _STRICT))
        typed = F.forall(members, lambda m: self._fits(m["key"], m["value"]))
        ok = is_json_object(value) & parsed[_CORRUPT].isNull() & F.coalesce(typed, F.lit(True))
        record = parsed.dropFields(_CORRUPT)
        return record, F.coalesce(ok, F.lit(False))

    def _fits(self, name: Column, member: Column) -> Column:
        """``from_json`` turns numbers into text and some texts into numbers; this tells them apart."""
        fits = F.lit(True)
        for field, dtype in self.fields:
            fits = F.when(name == field, _has_type(member, dtype.replace(" ", "").lower())).otherwise(fits)
        return F.coalesce(fits, F.lit(True))


def _has_type(member: Column, kind: str) -> Column:
    if kind.startswith("map<string,"):
        items = F.map_values(F.try_variant_get(member, "$", "map<string,variant>"))
        return F.forall(items, lambda x: _is_scalar(x, kind[len("map<string,"):-1]))
    if kind.startswith("array<"):
        items = F.try_variant_get(member, "$", "array<variant>")
        return F.forall(items, lambda x: _is_scalar(x, kind[len("array<"):-1]))
    return _is_scalar(member, kind)


def _is_scalar(value: Column, kind: str) -> Column:
    is_text = F.schema_of_variant(value).isin(*_TEXT_TYPES)
    return value.isNull() | (is_text if kind == "string" else F.schema_of_variant(value) != "STRING")


VISIT = JsonShape((("id", "string"), ("date", "string"), ("pageId", "int"),
                   ("userId", "string"), ("url", "string")))
METRIC = JsonShape((("name", "string"), ("timestamp", "bigint"),
                    ("fields", "map<string,double>"), ("tags", "map<string,string>")))
STUDENT = JsonShape((("id", "bigint"), ("name", "string"), ("password", "string"),
                     ("age", "int")))
BEHAVIOUR = JsonShape((("user_id", "string"), ("item_id", "string"),
                       ("category_id", "string"), ("behavior", "string"), ("ts", "string")))
PRODUCT = JsonShape((("id", "bigint"), ("categoryId", "bigint"), ("code", "string"),
                     ("shopId", "bigint"), ("shopName", "string"), ("brandId", "bigint"),
                     ("brandName", "string"), ("name", "string"), ("imageUrl", "string"),
                     ("status", "int"), ("type", "int"), ("tags", "array<string>"),
                     ("price", "bigint")))


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one complete JSON object (any members) and nothing else.

    Spark's parsers stop after the first value. As the only element of an array,
    and as the first of two, a value must leave the array's own end in place,
    so anything behind the object is noticed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    opens = value.rlike(r"\A[ \t\r\n]*\{")
    sound = F.from_json(value, f"`{_CORRUPT}` string", _STRICT)[_CORRUPT].isNull()
    return F.coalesce(opens & alone & followed & sound, F.lit(False))


def encode(record: Column) -> Column:
    """A struct as compact JSON text; null members are left out."""
    return F.to_json(record)
