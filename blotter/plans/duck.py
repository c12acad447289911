"""Text fragments for the DuckDB statements that check the jobs.

Each job that can be stated in SQL carries a DuckDB statement beside its
code, run over the same tables registered as views under their names. The
fragments below parse raw cells the way `blotter.functions.cells` does, but
with DuckDB's own functions (`try_strptime`, `regexp_full_match`), so the
two sides are independent implementations of the same rules.
"""

from __future__ import annotations

from blotter.columns import YEARS

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"


def trim(c: str) -> str:
    """Cell without surrounding ASCII whitespace."""
    return f"trim({c}, {_WS})"


def blank(c: str) -> str:
    """Cell is null or whitespace only."""
    return f"({c} IS NULL OR length({trim(c)}) = 0)"


def clean(c: str) -> str:
    """Trimmed cell, null when blank."""
    return f"nullif({trim(c)}, '')"


def date(c: str) -> str:
    """Date of a trimmed MM/dd/yyyy cell naming a real day, else null."""
    t = trim(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND TRY_CAST(substr({t}, 7, 4) AS INTEGER) >= 1 "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def good_date(c: str, years: tuple[int, int] = YEARS) -> str:
    """Date of a real MM/dd/yyyy day inside the year window, else null."""
    d = date(c)
    return f"(CASE WHEN year({d}) BETWEEN {years[0]} AND {years[1]} THEN {d} END)"


def time(c: str) -> str:
    """Seconds of day of a trimmed HH:mm:ss cell with hour 00-23, else null."""
    t = trim(c)
    h, m, s = (f"TRY_CAST(substr({t}, {p}, 2) AS INTEGER)" for p in (1, 4, 7))
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 THEN {h} * 3600 + {m} * 60 + {s} END)"
    )


def integer(c: str) -> str:
    """Integer of a trimmed signed-digits cell, else null."""
    t = trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(c: str) -> str:
    """Finite double of a trimmed decimal-number cell, else null."""
    t = trim(c)
    x = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite({x}) THEN {x} END)"


def point_part(c: str, i: int) -> str:
    """Latitude (i = 1) or longitude (i = 2) of a trimmed `(a, b)` cell of two finite numbers."""
    t = trim(c)
    pat = r"\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)"
    a = number(f"regexp_extract({t}, '{pat}', 1)")
    b = number(f"regexp_extract({t}, '{pat}', 2)")
    part = a if i == 1 else b
    return f"(CASE WHEN regexp_full_match({t}, '{pat}') AND {a} IS NOT NULL AND {b} IS NOT NULL THEN {part} END)"


def date_valid(start: str = "CMPLNT_FR_DT", end: str = "CMPLNT_TO_DT") -> str:
    """Both dates good and start <= end."""
    return f"({good_date(start)} <= {good_date(end)})"


def tag(c: str, years: tuple[int, int] = YEARS) -> str:
    """Base-type tag of a raw cell by the full first-match cascade."""
    t, low = trim(c), f"lower({c})"
    lo, hi = years
    a, b, y = (f"TRY_CAST(substr({t}, {p}, {n}) AS INTEGER)" for p, n in ((1, 2), (4, 2), (7, 4)))
    s2 = f"TRY_CAST(substr({t}, 7, 2) AS INTEGER)"
    date_shape = f"regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {a} <= 12 AND {b} <= 31"
    clock = f"regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {b} <= 59 AND {s2} <= 59"
    x = number(c)
    return f"""(CASE
      WHEN {blank(c)} THEN 'Empty'
      WHEN {low} IN ('n/a', 'unspecified') THEN 'NA'
      WHEN {c} = '999' THEN '999'
      WHEN {c} = '99' THEN '99'
      WHEN {low} = 'nan' THEN 'NaN'
      WHEN {low} = 'null' THEN 'NULL'
      WHEN {low} IN ('true', 'false') THEN 'Bool'
      WHEN {date_shape} THEN CASE WHEN {y} BETWEEN {lo} AND {hi} THEN 'date'
           WHEN {y} BETWEEN 1900 AND {lo - 1} OR {y} = {hi + 1} THEN 'OutDate' ELSE 'WayODate' END
      WHEN {clock} AND {a} <= 23 THEN 'time'
      WHEN {clock} AND {a} = 24 THEN '24hTime'
      WHEN {x} IS NOT NULL AND abs({x} - trunc({x})) < 1e-7 THEN 'int'
      WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN 'float'
      WHEN starts_with({t}, '(') AND ends_with({t}, ')') AND contains({t}, ',') THEN 'tuple'
      ELSE 'str' END)"""


def long_union(cols: list[str], expr, table: str = "complaints", extra: str = "") -> str:
    """UNION ALL of one SELECT per column: `expr(c)` gives the select list for column c."""
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {expr(c)} FROM {table} {extra}" for c in cols)
