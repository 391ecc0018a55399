"""User profiles as JSON lines: ``user_id``, ``username``, ``age`` and ``tags``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.parsed import OK, Parsed

# Variant type names of JSON values, as reported by schema_of_variant.
_INT, _STRING = "BIGINT", "STRING"
END_MARK = "end of line"


def _field(v, name: str):
    return F.try_variant_get(v, f"$.{name}", "variant")


def _typed(v, name: str, kind: str, sql_type: str):
    """The field when its JSON type is ``kind``, else NULL (no coercion of quoted numbers)."""
    field = _field(v, name)
    return F.when(F.schema_of_variant(field) == kind, F.try_variant_get(v, f"$.{name}", sql_type))


def parse_profile_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Profiles with a declared schema; empty lines skipped, malformed lines set aside.

    A line must hold one complete JSON object. ``user_id`` and ``age`` are kept only when
    they are JSON integers (a quoted number, a fraction or null give NULL; no range check),
    ``username`` only when it is a JSON string. ``tags`` keeps its raw JSON value.
    """
    # An object may repeat a key; its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    src = lines.where(F.col(line_col) != "")
    # As the first of two list elements, a line can't hide text after its object.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(f',"{END_MARK}"]')))
    staged = src.select(F.col(line_col).alias("raw_line"), pair.alias("_pair")).select(
        "raw_line", F.try_variant_get("_pair", "$[0]", "variant").alias("_v"),
        F.try_variant_get("_pair", "$[1]", "string").alias("_end"))
    ok = F.coalesce((F.col("_end") == END_MARK) & F.col("raw_line").rlike(r"\A\s*\{"), F.lit(False))
    tagged = staged.select(
        ok.alias(OK), "raw_line",
        _typed(F.col("_v"), "user_id", _INT, "bigint").alias("user_id"),
        _typed(F.col("_v"), "username", _STRING, "string").alias("username"),
        _typed(F.col("_v"), "age", _INT, "bigint").alias("age"),
        _field(F.col("_v"), "tags").alias("tags"),
    )
    return Parsed(tagged, ("user_id", "username", "age"), ("raw_line",))


def read_user_json(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Good profile rows (user_id, username, age)."""
    return parse_profile_lines(lines, line_col).good


def profile_tags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per tag: a string ``tags`` gives one tag, a list one per string element."""
    good = parse_profile_lines(lines, line_col).tagged.where(F.col(OK))
    t = F.col("tags")
    kind = F.schema_of_variant(t)
    as_list = F.filter(F.try_variant_get(t, "$", "array<variant>"),
                       lambda x: F.schema_of_variant(x) == _STRING)
    tags = (F.when(kind == _STRING, F.array(F.try_variant_get(t, "$", "string")))
            .when(kind.startswith("ARRAY"),
                  F.transform(as_list, lambda x: F.try_variant_get(x, "$", "string"))))
    return good.select("user_id", F.explode(tags).alias("tag"))
