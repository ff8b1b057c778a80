"""Decoding JSON text into typed columns, with a reason for every rejected line.

Each line is parsed once into a VARIANT; key presence, JSON type and value
are all read from that parsed form, so a key that is present with JSON null
stays valid, a missing key or a value of the wrong JSON type is rejected, and
keys that are not asked for are ignored whatever their order, even if they repeat.  The whole
text must be one object.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON value kinds a field may declare, with the variant type names each accepts
# (VOID is JSON null) and the SQL type it is read as.
KINDS: dict[str, tuple[tuple[str, ...], str]] = {
    "integer": (("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID"), "bigint"),
    "string": (("STRING", "VOID"), "string"),
    "number": (("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "VOID"), "double"),
    "boolean": (("BOOLEAN", "VOID"), "boolean"),
}


class RejectedRecords(ValueError):
    """Raised by strict decoding when some lines do not satisfy the declared fields."""


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def decode_json(df: DataFrame, col: str, fields: Mapping[str, str], keep: tuple[str, ...] = (),
                binary: bool = False) -> DataFrame:
    """Typed ``fields`` of the JSON object in ``col`` plus ``reject_reason`` (null when valid).

    ``fields`` maps each required key to a kind in :data:`KINDS`.  With
    ``binary=True`` the column holds bytes that must be valid UTF-8.
    Columns named in ``keep`` pass through unchanged.
    """
    raw = F.col(col)
    text = F.expr(f"try_validate_utf8(cast(`{col}` as string))") if binary else raw
    parsed = F.expr("try_parse_json(__text)")
    # A repeated key that isn't asked for must not reject its line; of one that is, the last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = df.select(*keep, raw.alias("__raw"), text.alias("__text")).withColumn("__v", parsed)
    v = F.col("__v")
    # The type without its parameters, such as DECIMAL(2,1).
    kinds = {k: F.split(F.schema_of_variant(F.expr(f"variant_get(__v, \"{_path(k)}\", 'variant')")), r"\(")[0] for k in fields}
    # The parser stops behind the first value; only a text that is a single value can stand alone in a list and behind a key.
    single = ((F.json_array_length(F.concat(F.lit("["), "__text", F.lit("]"))) == 1)
              & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), "__text", F.lit("}")))) == 1))
    checks: list[tuple[Column, Column]] = []
    if binary:
        checks.append((F.col("__raw").isNull(), F.lit("null value")))
        checks.append((F.col("__text").isNull(), F.lit("invalid UTF-8")))
    else:
        checks.append((F.col("__raw").isNull(), F.lit("null value")))
    checks.append((v.isNull(), F.lit("not JSON")))
    checks.append((~F.schema_of_variant(v).startswith("OBJECT<"), F.lit("not a JSON object")))
    checks.append((~F.coalesce(single, F.lit(False)), F.lit("text after the JSON object")))
    for key, kind in fields.items():
        accepted, _ = KINDS[kind]
        checks.append((kinds[key].isNull(), F.lit(f"missing key {key}")))
        checks.append((~kinds[key].isin(*accepted),
                       F.concat(F.lit(f"{key} is not {kind}: "), kinds[key])))
    reason = None
    for cond, why in checks:
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
    staged = staged.withColumn("reject_reason", reason)
    values = [
        F.expr(f"try_variant_get(__v, \"{_path(k)}\", '{KINDS[kind][1]}')").alias(k)
        for k, kind in fields.items()
    ]
    return staged.select(*keep, *values, F.col("__raw").alias(f"raw_{col}"), "reject_reason")


def split_valid(decoded: DataFrame, fields: Mapping[str, str], keep: tuple[str, ...] = (),
                raw_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid rows with keep + fields, rejected rows with the raw text and reason)``."""
    raw = raw_col or next(c for c in decoded.columns if c.startswith("raw_"))
    valid = decoded.where(F.col("reject_reason").isNull()).select(*keep, *fields)
    rejected = decoded.where(F.col("reject_reason").isNotNull()).select(*keep, raw, "reject_reason")
    return valid, rejected


def decode_records(df: DataFrame, col: str, fields: Mapping[str, str], keep: tuple[str, ...] = (),
                   strict: bool = False, binary: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode and split; with ``strict=True`` any rejected line fails the call."""
    decoded = decode_json(df, col, fields, keep, binary)
    valid, rejected = split_valid(decoded, fields, keep)
    if strict:
        bad = rejected.select("reject_reason").limit(1).collect()
        if bad:
            raise RejectedRecords(f"lines failed to decode, first reason: {bad[0][0]}")
    return valid, rejected
