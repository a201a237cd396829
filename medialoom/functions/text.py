"""String expressions for keys, slugs and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_slug(c: Column | str) -> Column:
    """Strip all leading '/', then turn every other '/' into '_'.  '/' gives ''."""
    return F.regexp_replace(F.regexp_replace(_c(c), r"^/+", ""), "/", "_")


def zero_pad(c: Column | str, width: int = 5) -> Column:
    """Decimal text with at least ``width`` digits (longer values are kept whole)."""
    return F.format_string(f"%0{width}d", _c(c).cast("bigint"))


def replace_prefix(c: Column | str, old: str, new: str) -> Column:
    """Literal replacement of ``old`` by ``new`` (API URL to public URL)."""
    return F.replace(_c(c), F.lit(old), F.lit(new))


def base_name(path: Column | str, suffix: str = "") -> Column:
    """File name of a path, without ``suffix`` when it ends with it."""
    name = F.substring_index(_c(path), "/", -1)
    if not suffix:
        return name
    return F.when(
        name.endswith(F.lit(suffix)), name.substr(F.lit(1), F.length(name) - len(suffix))
    ).otherwise(name)


def normalize_title(c: Column | str) -> Column:
    """Wiki title form: '_' to space, white-space runs collapsed, trimmed,
    first character upper-cased (Unicode-aware), the rest unchanged."""
    t = F.trim(F.regexp_replace(F.regexp_replace(_c(c), "_", " "), r"\s+", " "))
    return F.concat(F.upper(F.substring(t, 1, 1)), t.substr(F.lit(2), F.length(t)))


# A run of percent-encoded bytes, a run of other characters, or a lone percent sign.
_ENCODED_PARTS = r"(?s)(?:%[0-9A-Fa-f]{2})+|[^%]+|%"


def percent_decoded(c: Column | str) -> Column:
    """Text with its %XX sequences decoded as UTF-8; '+' is a plus sign.

    Text in which any sequence isn't valid UTF-8 stays as written as a whole.
    A character of other text never completes a sequence, so each run of
    encoded bytes can be decoded by itself.
    """
    text = _c(c)

    def decoded(part: Column) -> Column:
        as_bytes = F.unhex(F.replace(part, F.lit("%"), F.lit("")))
        return F.when(F.length(part) < 3, part).when(part.startswith("%"), F.try_validate_utf8(as_bytes.cast("string"))).otherwise(part)

    parts = F.transform(F.regexp_extract_all(text, F.lit(_ENCODED_PARTS), 0), decoded)
    valid = ~F.exists(parts, lambda part: part.isNull())
    return F.when(text.contains("%") & valid, F.array_join(parts, "")).otherwise(text)


def snapshot_date(path: Column | str) -> Column:
    """Date in a ``snapshot.<yyyy-mm-dd>.csv.gz`` file name."""
    return F.regexp_extract(_c(path), r"snapshot\.(\d{4}-\d{2}-\d{2})\.csv", 1).try_cast("date")


# An escaped UTF-16 surrogate pair: high surrogate D800-DBFF, low surrogate DC00-DFFF.
_SURROGATE_PAIR = r"(?i)\\u(d[89ab][0-9a-f]{2})\\u(d[c-f][0-9a-f]{2})"


def raw_supplementary(c: Column | str) -> Column:
    r"""JSON text with escaped surrogate pairs written as the characters they encode.

    When ``from_json`` keeps a nested value as text it re-serializes it, and
    writes characters outside the Basic Multilingual Plane (emoji) as escaped
    pairs such as ``\uD83D\uDE00`` while other text stays raw.  Writing
    them raw makes the text compact JSON with every character as itself.
    Only the pairs found in a value are decoded, in the JVM.
    """
    col = _c(c)
    pairs = F.regexp_extract_all(col, F.lit(_SURROGATE_PAIR), 0)
    return F.aggregate(
        F.array_distinct(pairs), col,
        lambda acc, m: F.replace(
            acc, m, F.decode(F.unhex(F.concat(F.substring(m, 3, 4), F.substring(m, 9, 4))), "UTF-16BE")
        ),
    )

