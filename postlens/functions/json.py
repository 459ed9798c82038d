"""Decoding post JSON with strict field types.

Fields are read into ``variant`` values first so a field of the wrong JSON
type can be told apart from a string: Spark's string conversion would
otherwise turn a number or an object into its text.  Only the named fields
are materialised; the JSON parser skips the rest of each record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Fields the jobs read from a post record.
POST_FIELDS = ("id", "id_str", "created_at", "text", "lang", "timestamp_ms", "user")
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Integral JSON numbers, as variant reports them.
INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def one_object(text: Column, kind: str | StructType) -> Column:
    """JSON text as an array with one struct of type ``kind``; null unless it is one JSON object.

    The parser stops after the first value of a text, so the text is read as
    the content of an array: anything besides one object makes more elements,
    or none.
    """
    many = f"array<{kind}>" if isinstance(kind, str) else ArrayType(kind)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), many, STRICT)
    return F.get(F.filter(F.array(elements), lambda own: F.size(own) == 1), F.lit(0))


def parse_post(text: Column, also: tuple[str, ...] = ()) -> Column:
    """Parse JSON text into a struct of variant fields; null unless it is one JSON object.

    ``also`` names top-level fields to read besides POST_FIELDS.
    """
    fields = (*POST_FIELDS, *also)
    kinds = ", ".join(f"{f}: {'struct<id_str: variant>' if f == 'user' else 'variant'}" for f in fields)
    single = one_object(text, f"struct<{kinds}>")
    posts = F.transform(single, lambda p: F.struct(*[p[f].alias(f) for f in fields], exact_id(p["id"], text).alias("exact_id")))
    return F.get(posts, F.lit(0))


def exact_id(v: Column, text: Column) -> Column:
    """The id of a post's text if it is written with an exponent, else null.

    A variant holds such a number as a double, which keeps 15 digits; read as a
    decimal it keeps all.  Decimals are rounded, so one with a fraction differs
    from the other.
    """
    whole, fine = (F.from_json(text, f"id decimal(38,{scale})", STRICT)["id"] for scale in (0, 19))
    return F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT") & F.coalesce(whole.try_cast("decimal(38,19)") == fine, F.lit(True)), whole)


def is_object(parsed: Column) -> Column:
    """True when the parsed input was one JSON object."""
    return parsed.isNotNull()


def string_field(v: Column) -> Column:
    """The value as a string when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def long_field(v: Column) -> Column:
    """The value as a bigint when it is a JSON integer in its range, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def decimal_id_field(v: Column, exact: Column) -> Column:
    """The value as decimal(38,0) when it is a JSON number with an integral
    value below 1e38 (``7``, ``7.0`` or ``7e0``), else null; ``exact`` is what
    :func:`exact_id` gives."""
    kind = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    integral_double = kind.isin("DOUBLE", "FLOAT") & (F.rint(d) == d) & (F.abs(d) < F.lit(1e38))
    return F.when(kind.rlike(INTEGRAL), F.try_variant_get(v, "$", "decimal(38,0)")).when(
        integral_double, exact
    )


def post_columns(parsed: Column) -> dict[str, Column]:
    """Typed post columns from :func:`parse_post` output, by name."""
    cols = {
        "id": decimal_id_field(parsed["id"], parsed["exact_id"]),
        "id_str": string_field(parsed["id_str"]),
        "created_at": string_field(parsed["created_at"]),
        "text": string_field(parsed["text"]),
        "lang": string_field(parsed["lang"]),
        "timestamp_ms": string_field(parsed["timestamp_ms"]),
        "user_id_str": string_field(parsed["user"]["id_str"]),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# The canonical post: the archived and streamed layouts merged, all nullable.
# Coordinates are doubles; entities stay JSON text.
POST_SCHEMA = (
    "created_at string, id decimal(38,0), id_str string, text string, source string, truncated boolean, "
    "in_reply_to_status_id_str string, in_reply_to_user_id_str string, in_reply_to_screen_name string, "
    "user struct<id_str: string, name: string, screen_name: string, location: string, description: string, "
    "verified: boolean, followers_count: int, friends_count: int, listed_count: int, favourites_count: int, "
    "statuses_count: int, created_at: string, utc_offset: int, time_zone: string, geo_enabled: boolean, "
    "lang: string, profile_image_url_https: string>, "
    "coordinates struct<coordinates: array<double>, type: string>, retweeted_status struct<id_str: string>, "
    "is_quote_status boolean, quote_count int, reply_count int, retweet_count int, favorite_count int, "
    "entities string, favorited boolean, retweeted boolean, lang string, timestamp_ms string"
)
