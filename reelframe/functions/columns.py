"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  ANSI mode is on by default in
Spark 4, so every cast of delivered text uses ``try_cast`` or a digit check
and every division is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Removes the last extension of a path: a final '.' plus characters other
#: than '.' and '/', unless the '.' starts the last path segment.
LAST_EXTENSION = r"([^/.][^/]*)\.[^./]*$"

#: Genre lists are delivered as text of ``{'id': n, 'name': '...'}`` objects.
GENRE_LIST_TYPE = "array<struct<name:string>>"

_DIGITS = r"^[0-9]+\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_digits(c: Column | str) -> Column:
    """True for text of decimal digits only, however many."""
    return _c(c).rlike(_DIGITS)


def digits_as_long(c: Column | str) -> Column:
    """The text read as an integer when it is all decimal digits, else NULL."""
    c = _c(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def digits_as_int(c: Column | str) -> Column:
    """The text as a signed 32-bit integer when it is all digits and fits, else NULL."""
    c = _c(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def release_year(c: Column | str) -> Column:
    """First four characters of a date (fewer if shorter) as an integer, when all digits.

    '1995-10-30' gives 1995, '22' gives 22, 'abcd', '' and NULL give NULL.
    """
    head = F.substring(_c(c), 1, 4)
    return F.when(head.rlike(_DIGITS), head.try_cast("int"))


def drop_first_char(c: Column) -> Column:
    return F.substring(c, 2, 2147483647)


def image_id(poster_path: Column | str) -> Column:
    """Image id of a poster path: last extension removed, then the first character dropped.

    '/abc.png' gives 'abc', '/a.v2.png' gives 'a.v2', '/noext' gives 'noext'.
    """
    stripped = F.regexp_replace(_c(poster_path), LAST_EXTENSION, "$1")
    return drop_first_char(stripped)


def file_name(path: Column | str) -> Column:
    """Part of a file URI after its last '/'."""
    return F.substring_index(_c(path), "/", -1)


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes of a URI path; '+' stays a plus, bad escapes keep the text."""
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def file_image_id(path: Column | str) -> Column:
    """Image id of a cached file: its name, percent-decoded, minus its last extension."""
    return F.regexp_replace(percent_decode(file_name(path)), LAST_EXTENSION, "$1")


def poster_file_name(poster_path: Column | str) -> Column:
    """Name of the cached file for a poster path: the path without its first character."""
    return drop_first_char(_c(poster_path))


def poster_url(poster_path: Column | str, base_url: str) -> Column:
    """Download URL of a poster: the base URL followed by the full poster path."""
    return F.concat(F.lit(base_url), _c(poster_path))


def has_poster(poster_path: Column | str) -> Column:
    """True when a poster path is neither NULL nor empty."""
    c = _c(poster_path)
    return c.isNotNull() & (c != "")


def parse_genres(text: Column | str) -> Column:
    """Parse a genre list; NULL for empty, non-list or unparseable text.

    Single- and double-quoted strings are accepted, so ``"Children's"`` keeps
    its apostrophe.
    """
    t = _c(text)
    # The parser ignores what follows a list, but not between the fields of an object.
    whole = F.from_json(F.concat(F.lit('{"list":'), t, F.lit(',"end":true}')),
                        f"struct<list: {GENRE_LIST_TYPE}, end: boolean>", {"allowSingleQuotes": "true"})
    return F.when(t.rlike(r"^\s*\[") & whole["end"], F.filter(whole["list"], lambda g: g.isNotNull()))


def valid_rating(rating: Column | str) -> Column:
    """A rating in half-star steps between 0.5 and 5.0 (NULL, NaN and 0.0 are not)."""
    r = _c(rating)
    return (r.isNotNull() & ~F.isnan(r) & (r >= 0.5) & (r <= 5.0)
            & ((r * 2) == F.floor(r * 2)))


def fits_int(c: Column | str) -> Column:
    c = _c(c)
    return c.isNotNull() & (c >= -2147483648) & (c <= 2147483647)


def rgb_to_hsv(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """Hue, saturation and value of an RGB colour in [0, 1], hue as a fraction of a turn."""
    v = F.greatest(r, g, b)
    d = v - F.least(r, g, b)
    x = (F.when(r == v, (g - b) / d)
         .when(g == v, F.lit(2.0) + (b - r) / d)
         .otherwise(F.lit(4.0) + (r - g) / d))
    h = F.when(d == 0, F.lit(0.0)).otherwise(x / 6 - F.floor(x / 6))
    s = F.when(d == 0, F.lit(0.0)).otherwise(d / v)
    return h, s, v


def _clamp01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def hue_color(h: Column | str) -> tuple[Column, Column, Column]:
    """RGB of a hue on the seven-stop rainbow, interpolated linearly."""
    h6 = _c(h) * 6
    r = _clamp01(F.abs(h6 - 3) - 1)
    g = _clamp01(2 - F.abs(h6 - 2))
    b = _clamp01(2 - F.abs(h6 - 4))
    return r, g, b


def marker_size(s: Column | str) -> Column:
    """Scatter marker size for a saturation: s x 5 + 2."""
    return _c(s) * 5 + 2


def split_side(key_text: Column, seed: int = 42, train: float = 0.75) -> Column:
    """'train' or 'test' for a key, from the MD5 of ``seed:key``.

    The first eight hex digits of the digest, read as an unsigned integer,
    are compared with ``train x 2^32``.  The side depends only on the key, so
    it is the same on every run, partitioning and order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    x = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(x < F.lit(train * 4294967296.0), F.lit("train")).otherwise(F.lit("test"))
