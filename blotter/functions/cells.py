"""Column expressions that read the raw text cells of the complaint export.

Every cell of the export is text. These helpers turn a cell into a trimmed
string, a date, seconds of the day, an integer, a finite double or a point,
and give each cell its base-type tag. They are plain Spark expressions, so
they stay inside whole-stage code generation and never raise on dirty text:
anything that does not have the expected shape becomes null.

Shapes are checked with anchored regular expressions before any number is
read, so `1/5/2010` is no date; `02/30/2010` is none either, since the calendar
has no such day. An expression names its cell as few times as it can, because
Spark works a cell out anew wherever a branch names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import YEARS

# ASCII whitespace removed around a cell: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# The shapes end at the very end of the text, where nothing follows; `$` would also match before a last line break.
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}(?![\s\S])"
TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}(?![\s\S])"
CLOCK_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?![\s\S])"
INT_SHAPE = r"^[+-]?[0-9]+(?![\s\S])"
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"


def _spaced(*shapes: str) -> str:
    """A pattern of shapes that follow each other, with `WHITESPACE` allowed around each."""
    return "^[ \\t-\\r]*" + "[ \\t-\\r]*".join(s.removeprefix("^").removesuffix(r"(?![\s\S])") for s in shapes) + r"[ \t-\r]*(?![\s\S])"


SPACED_DATE, SPACED_CLOCK, SPACED_INT, SPACED_NUMBER = map(_spaced, (DATE_SHAPE, CLOCK_SHAPE, INT_SHAPE, NUMBER_SHAPE))
SPACED_POINT = _spaced(r"\(", NUMBER_SHAPE, ",", NUMBER_SHAPE, r"\)")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bare(c: Column) -> Column:
    return (c > "!") & (F.right(c, F.lit(1)) > " ")


def trimmed(c: str | Column) -> Column:
    """The cell without surrounding whitespace; null stays null.

    Most cells have none: all of `WHITESPACE` sorts up to the space, so a look at both ends
    spares them the far slower search for single characters.
    """
    c = _col(c)
    return F.when(_bare(c), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def blank(c: str | Column) -> Column:
    """True when the cell is null or holds only whitespace."""
    c = _col(c)
    return c.isNull() | (F.length(trimmed(c)) == 0)


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with blank cells as null."""
    c = _col(c)
    t = F.btrim(c, F.lit(WHITESPACE))
    return F.when(_bare(c), c).when(t != "", t)


def _digits(t: Column, pos: int, length: int) -> Column:
    return F.substring(t, pos, length).try_cast("int")


def _date_of(c: str | Column, years: tuple[int, int] | None) -> Column:
    t = trimmed(c)
    year_ok = ~t.endswith("/0000") if years is None else _digits(t, 7, 4).between(years[0], years[1])
    iso = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 1, 2), F.substring(t, 4, 2))
    return F.when(_col(c).rlike(SPACED_DATE) & year_ok, iso.try_cast("date"))


def parse_date(c: str | Column) -> Column:
    """Date of a `MM/dd/yyyy` cell that names a real calendar day, any year.

    The cell is trimmed first. Month and day must have two digits; year 0000
    does not exist in the calendar and gives null, as does any other text.
    """
    return _date_of(c, None)


def in_years(d: Column, years: tuple[int, int] = YEARS) -> Column:
    """True when a date lies in the inclusive year window; null for null."""
    return F.year(d).between(years[0], years[1])


def good_date(c: str | Column, years: tuple[int, int] = YEARS) -> Column:
    """Date of a cell that is a real `MM/dd/yyyy` day inside the year window, else null.

    The year is tested on the text before the date is built, so the cell is
    parsed once.
    """
    return _date_of(c, years)


def parse_time(c: str | Column) -> Column:
    """Seconds of the day of a `HH:mm:ss` cell, hour 00-23; `24:00:00` and other text give null."""
    t = trimmed(c)
    h, m, s = _digits(t, 1, 2), _digits(t, 4, 2), _digits(t, 7, 2)
    return F.when(_col(c).rlike(SPACED_CLOCK), h * 3600 + m * 60 + s)


def parse_int(c: str | Column, type_: str = "int") -> Column:
    """Integer of a cell holding an optional sign and digits only; null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(SPACED_INT), c.try_cast(type_))


def _finite(x: Column) -> Column:
    # The remainder by infinity is the number itself if it is finite, else no number; so it is read once.
    return F.nanvl(x % F.lit(float("inf")), F.lit(None).cast("double"))


def parse_number(c: str | Column) -> Column:
    """Finite double of a decimal number cell (sign, digits, fraction, exponent); null otherwise.

    Text such as `inf`, `nan` or `1e999` is not a finite number and gives null.
    """
    c = _col(c)
    return F.when(c.rlike(SPACED_NUMBER), _finite(c.try_cast("double")))


def parse_point(c: str | Column) -> Column:
    """`struct<lat, lon>` of a `(a, b)` cell holding two finite numbers, else null."""
    c = _col(c)
    lat = _finite(F.substring_index(F.substring_index(c, ",", 1), "(", -1).try_cast("double"))
    lon = _finite(F.substring_index(F.substring_index(c, ",", -1), ")", 1).try_cast("double"))
    return F.when(c.rlike(SPACED_POINT) & lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def is_integral(x: Column) -> Column:
    """Whether a number is within 1e-7 of its truncation toward zero, whatever its size."""
    return F.abs(x % 1) < 1e-7


# Tags of the first-match cascade, in order. The short cascade used by the
# validators leaves out the five marked by `FULL_ONLY`.
TAGS = [
    "Empty", "NA", "999", "99", "NaN", "NULL", "Bool", "date", "OutDate",
    "WayODate", "time", "24hTime", "int", "float", "tuple", "str",
]
FULL_ONLY = {"NA", "999", "99", "NaN", "Bool"}


def shape_signature(t: Column) -> Column:
    """The text with every digit written as 9: `12/31/2010` becomes `99/99/9999`."""
    return F.translate(t, "0123456789", "9999999999")


def _number_candidate(t: Column) -> Column:
    # Cheap gate before the number pattern: only digits, sign, point and exponent.
    return (F.length(t) > 0) & (F.length(F.translate(t, "0123456789+-.eE", "")) == 0)


def _tag_cascade(raw: Column, t: Column, low: Column, sig: Column, x: Column, cascade: str,
                 years: tuple[int, int]) -> Column:
    lo, hi = years
    a, b = _digits(t, 1, 2), _digits(t, 4, 2)
    y, s = _digits(t, 7, 4), _digits(t, 7, 2)
    date_shape = (sig == "99/99/9999") & (a <= 12) & (b <= 31)
    clock = (sig == "99:99:99") & (b <= 59) & (s <= 59)

    steps: list[tuple[str, Column]] = [
        ("Empty", raw.isNull() | (F.length(t) == 0)),
        ("NA", low.isin("n/a", "unspecified")),
        ("999", raw == "999"),
        ("99", raw == "99"),
        ("NaN", low == "nan"),
        ("NULL", low == "null"),
        ("Bool", low.isin("true", "false")),
        ("date", date_shape & y.between(lo, hi)),
        ("OutDate", date_shape & (y.between(1900, lo - 1) | (y == hi + 1))),
        ("WayODate", date_shape),
        ("time", clock & (a <= 23)),
        ("24hTime", clock & (a == 24)),
        ("int", x.isNotNull() & is_integral(x)),
        ("float", _number_candidate(t) & t.rlike(NUMBER_SHAPE)),
        ("tuple", t.startswith("(") & t.endswith(")") & t.contains(",")),
    ]
    if cascade == "short":
        steps = [s for s in steps if s[0] not in FULL_ONLY]
    elif cascade != "full":
        raise ValueError(f"unknown cascade {cascade!r}")
    expr = F.when(steps[0][1], F.lit(steps[0][0]))
    for tag, cond in steps[1:]:
        expr = expr.when(cond, F.lit(tag))
    return expr.otherwise(F.lit("str"))


def cell_tag(c: str | Column, cascade: str = "full", years: tuple[int, int] = YEARS) -> Column:
    """Base-type tag of a raw cell by the first-match cascade of `TAGS`.

    Empty: blank. NA: untrimmed `N/A` or `UNSPECIFIED`, any case. `999`, `99`:
    exactly that text. NaN, NULL: `nan`, `null`, any case. Bool: `true`,
    `false`, any case. On the trimmed text then: `MM/dd/yyyy` shapes (month
    00-12, day 00-31, calendar unchecked) are `date` inside the year window,
    `OutDate` for 1900 to the year before it or the year after it, and
    `WayODate` for other years; `HH:mm:ss` with hour 00-23 is `time` and hour
    24 is `24hTime`; decimal numbers are `int` when within 1e-7 of their
    truncation, else `float`; `(...)` holding a comma is `tuple`; the rest is
    `str`. `cascade="short"` skips NA, 999, 99, NaN and Bool.

    For many columns at once use `with_cell_tags`, which compiles to far
    smaller code.
    """
    raw = _col(c)
    t = trimmed(raw)
    return _tag_cascade(raw, t, F.lower(raw), shape_signature(t), parse_number(t), cascade, years)


def with_cell_tags(df: DataFrame, cols: list[str], keep: list[str], cascade: str = "full",
                   years: tuple[int, int] = YEARS, suffix: str = "") -> DataFrame:
    """Select `keep` plus the tag of each column in `cols` (named `<col><suffix>`).

    The work is staged in three projections: trimmed and lower-cased text,
    then the parsed number, then the cascade over those columns. Spark keeps
    the stages apart because each intermediate column is used several times,
    so every cell is trimmed and parsed once and the generated code of each
    stage stays small, however many columns are tagged.
    """
    n = len(cols)
    s1 = df.select(
        *keep,
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)],
        *[trimmed(c).alias(f"_t{i}") for i, c in enumerate(cols)],
        *[F.lower(c).alias(f"_l{i}") for i, c in enumerate(cols)],
    )
    s2 = s1.select(
        *keep,
        *[F.col(f"_{k}{i}") for k in "rtl" for i in range(n)],
        *[shape_signature(F.col(f"_t{i}")).alias(f"_s{i}") for i in range(n)],
        *[F.when(_number_candidate(F.col(f"_t{i}")) & F.col(f"_t{i}").rlike(NUMBER_SHAPE),
                 _finite(F.col(f"_t{i}").try_cast("double"))).alias(f"_x{i}") for i in range(n)],
    )
    return s2.select(*keep, *[
        _tag_cascade(F.col(f"_r{i}"), F.col(f"_t{i}"), F.col(f"_l{i}"), F.col(f"_s{i}"), F.col(f"_x{i}"),
                     cascade, years)
        .alias(f"{c}{suffix}")
        for i, c in enumerate(cols)
    ])
