"""JSON codecs for record keys and ``{"cpu":..,"ram":..}`` payloads.

Everything here is built from Spark's variant and string functions, so the
decoding runs JVM-side inside whole-stage codegen; no Python UDF touches a
record.

Validity rules
--------------
Key, JSON format: the UTF-8 text must be a JSON document whose value is a
string; white space around it is allowed and escapes are decoded.  Numbers,
objects and malformed text are invalid.

Key, raw format: the key bytes as UTF-8, unchanged.

Payload: a JSON object with fields named exactly ``cpu`` and ``ram`` (case
matters), each a JSON number or a string holding a plain decimal number
(sign, digits, point, exponent; no comma or spaces), finite and below 1e20
in magnitude.  Other fields are ignored.  Null, empty, malformed,
single-quoted, array, missing or null fields, booleans and NaN are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowtide.functions.decimals import MEASURE_TYPE

# A plain decimal number as it may appear inside a JSON string.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# JSON insignificant white space.
_WS = r"[ \t\r\n]*"
# Variant types that hold a JSON number.
_NUMBER_TYPES = ("BIGINT", "DOUBLE")

MEASURES = ("cpu", "ram")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_raw_key(key: Column | str) -> Column:
    """Machine id of a raw key: its bytes as UTF-8, unchanged."""
    return _col(key).cast("string")


def _only_document(text: Column, parsed: Column) -> Column:
    """The JSON document of ``text``, null unless it is valid UTF-8 and nothing else.

    The parser stops after the first document, so ``text`` is parsed as the
    first element of an array (see :func:`_in_array`) whose second and last
    element must be the one put behind it.  A text that closes the array
    itself can't be a field of an object as well.
    """
    alone = (F.try_variant_get(parsed, "$[1]", "string") == F.lit("0")) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    whole = ~F.contains(text, F.lit("]")) | in_object.isNotNull()
    return F.when(alone & whole & F.is_valid_utf8(text), F.try_variant_get(parsed, "$[0]", "variant"))


def _in_array(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def _exact(name: str, payload: str, kind: str, text: str) -> Column:
    """A measure as written: numbers with an exponent are read from the payload, as the variant holds them as doubles."""
    written = F.from_json(payload, f"{name} decimal(38,18)")[name]
    return F.when(F.col(kind) == F.lit("DOUBLE"), written).otherwise(F.col(text).try_cast(MEASURE_TYPE))


def _measure_problem(name: str, field: Column, kind: Column, text: Column, value: Column) -> Column:
    numeric = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    textual = (kind == F.lit("STRING")) & text.rlike(PLAIN_NUMBER)
    return (
        F.when(field.isNull() | (kind == F.lit("VOID")), F.lit(f"missing {name}"))
        .when(~(numeric | textual), F.lit(f"{name} not a number"))
        .when(value.isNull(), F.lit(f"{name} out of range"))
    )


def _shape_problem(text: Column, doc: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("null payload"))
        .when(doc.isNull(), F.lit("malformed payload"))
        .when(~text.rlike(f"(?s)^{_WS}\\{{.*\\}}{_WS}$"), F.lit("payload not an object"))
    )


def with_payload(df: DataFrame, value: str = "value", cpu: str = "cpu", ram: str = "ram",
                 problem: str = "value_problem") -> DataFrame:
    """Decode the JSON payload column ``value`` of ``df``.

    Adds ``cpu`` and ``ram`` (``DECIMAL(38,18)``, both null when invalid)
    and ``problem`` (the first failed check, null when valid).  The payload
    is parsed once: every step is its own projection over the parsed
    variant, and Catalyst keeps a non-cheap expression that is used several
    times in its own projection instead of inlining it into each use.
    """
    tmp = {m: {k: f"_{m}_{k}" for k in ("field", "kind", "text", "dec")} for m in MEASURES}
    df = df.withColumn("_ptext", F.col(value).cast("string"))
    df = df.withColumn("_pall", _in_array(F.col("_ptext")))
    df = df.withColumn("_pdoc", _only_document(F.col("_ptext"), F.col("_pall")))
    df = df.select("*", *[F.try_variant_get("_pdoc", f"$.{m}", "variant").alias(tmp[m]["field"]) for m in MEASURES])
    df = df.select("*", *[c for m in MEASURES for c in (
        F.schema_of_variant(tmp[m]["field"]).alias(tmp[m]["kind"]),
        F.try_variant_get(tmp[m]["field"], "$", "string").alias(tmp[m]["text"]),
    )])
    df = df.select("*", *[_exact(m, "_ptext", tmp[m]["kind"], tmp[m]["text"]).alias(tmp[m]["dec"]) for m in MEASURES])
    problems = [_shape_problem(F.col("_ptext"), F.col("_pdoc"))] + [
        _measure_problem(m, *(F.col(tmp[m][k]) for k in ("field", "kind", "text", "dec"))) for m in MEASURES
    ]
    df = df.withColumn(problem, F.coalesce(*problems))
    ok = F.col(problem).isNull()
    df = df.withColumn(cpu, F.when(ok, F.col(tmp["cpu"]["dec"]))).withColumn(ram, F.when(ok, F.col(tmp["ram"]["dec"])))
    return df.drop("_ptext", "_pall", "_pdoc", *[c for m in MEASURES for c in tmp[m].values()])


def with_json_key(df: DataFrame, key: str = "key", machine: str = "machine", when: Column | None = None) -> DataFrame:
    """Decode a JSON-quoted key column once; ``when`` limits the parse to
    the rows that need it."""
    text = F.col(key).cast("string")
    parsed = _in_array(text)
    df = df.withColumn("_kall", parsed if when is None else F.when(when, parsed))
    df = df.withColumn("_kdoc", _only_document(text, F.col("_kall")))
    is_string = (F.schema_of_variant("_kdoc") == F.lit("STRING")) & text.rlike(f'(?s)^{_WS}".*"{_WS}$')
    return df.withColumn(machine, F.when(is_string, F.try_variant_get("_kdoc", "$", "string"))).drop("_kall", "_kdoc")


def _compact_number(d: Column) -> Column:
    """Plain decimal text without trailing zeros (``4.500000`` -> ``4.5``).

    Every value is rendered with 18 fractional digits first, so only
    fractional zeros are stripped and integers keep theirs (``100``).
    """
    return F.regexp_replace(d.cast(MEASURE_TYPE).cast("string"), r"\.?0+$", "")


def _full_number(d: Column) -> Column:
    """Plain decimal text with all 18 decimals."""
    return d.cast(MEASURE_TYPE).cast("string")


def encode_payload(cpu: Column | str, ram: Column | str, compact: bool = True) -> Column:
    """UTF-8 JSON ``{"cpu":..,"ram":..}`` with exact numbers, without trailing zeros if ``compact``."""
    number = _compact_number if compact else _full_number
    return F.concat(
        F.lit('{"cpu":'), number(_col(cpu)),
        F.lit(',"ram":'), number(_col(ram)),
        F.lit("}"),
    ).cast("binary")


def encode_json_key(machine: Column | str) -> Column:
    """The machine id as a JSON string, as UTF-8 bytes (quotes included)."""
    return F.to_json(_col(machine).cast("variant")).cast("binary")
