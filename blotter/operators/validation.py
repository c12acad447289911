"""Cell validation: VALID, INVALID or NULL for every cell of the 23 non-id columns.

A rule gives each column a declared base type, a placeholder for blank cells
and a status expression. All rules are evaluated in one projection and the
wide row is turned into one report row per cell with `inline`, so the whole
report is one scan with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.columns import (
    CELL_COLUMNS, COORDINATE_BOUNDS, END_DATE, END_TIME, ID, LATITUDE, LONGITUDE, PLACEHOLDERS,
    POINT, REPORT_DATE, SEMANTIC_LABELS, START_DATE, START_TIME, YEARS,
)
from blotter.functions.cells import blank, good_date, parse_number, parse_time, is_integral

VALID, INVALID, NULL = "VALID", "INVALID", "NULL"


@dataclass(frozen=True)
class Rule:
    """How one column is validated: declared base type and the condition for VALID.

    `valid` refers to the parsed columns added by `with_parsed` (`parsed(...)`),
    so each date, time and number is parsed once per row however many rules
    use it.
    """

    column: str
    base_type: str
    valid: Column

    def status(self) -> Column:
        return (
            F.when(F.col(blank_name(self.column)), F.lit(NULL))
            .when(F.coalesce(self.valid, F.lit(False)), F.lit(VALID))
            .otherwise(F.lit(INVALID))
        )


NUMBER_COLUMNS = ("KY_CD", "PD_CD", "X_COORD_CD", "Y_COORD_CD", LATITUDE, LONGITUDE)


def blank_name(c: str) -> str:
    return f"__blank_{c}"


def parsed(name: str) -> Column:
    """A parsed value added by `with_parsed`: start, end, report, start_time, end_time or a number column."""
    return F.col(f"__{name}")


def with_parsed(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Add the parsed dates, times and numbers and the blank flag of every cell the rules read."""
    cols = {
        "__start": good_date(START_DATE, years),
        "__end": good_date(END_DATE, years),
        "__report": good_date(REPORT_DATE, years),
        "__start_time": parse_time(START_TIME),
        "__end_time": parse_time(END_TIME),
        **{f"__{c}": parse_number(c) for c in NUMBER_COLUMNS},
        **{blank_name(c): blank(c) for c in CELL_COLUMNS},
    }
    return df.withColumns(cols)


def date_rules() -> list[Rule]:
    """Start, end and report dates: good dates in order against the start (or end) date."""
    s, e, r = parsed("start"), parsed("end"), parsed("report")
    return [
        Rule(START_DATE, "DATETIME", s.isNotNull() & (e.isNull() | (s <= e))),
        Rule(END_DATE, "DATETIME", e.isNotNull() & s.isNotNull() & (e >= s)),
        Rule(REPORT_DATE, "DATETIME", r.isNotNull() & s.isNotNull() & (r >= s)),
    ]


def time_rules() -> list[Rule]:
    """Start and end times: good clock times, the start instant not after the end instant."""
    s, e = parsed("start"), parsed("end")
    st, et = parsed("start_time"), parsed("end_time")
    known = s.isNotNull() & st.isNotNull() & e.isNotNull() & et.isNotNull()
    after = (s > e) | ((s == e) & (st > et))
    return [
        Rule(START_TIME, "DATETIME", st.isNotNull() & ~(known & after)),
        Rule(END_TIME, "DATETIME", et.isNotNull() & known & ~after),
    ]


def code_rules(cols: tuple[str, ...] = ("KY_CD", "PD_CD"), width: int = 3) -> list[Rule]:
    """Codes: an integral number whose raw text is exactly `width` characters."""
    return [Rule(c, "INT", is_integral(parsed(c)) & (F.length(c) == width)) for c in cols]


TEXT_COLUMNS = (
    "OFNS_DESC", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC", "BORO_NM",
    "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM", "HADEVELOPT",
)


def presence_rules(cols: tuple[str, ...] = TEXT_COLUMNS) -> list[Rule]:
    """Descriptive columns: any non-blank text is VALID."""
    return [Rule(c, "INT" if c == "ADDR_PCT_CD" else "TEXT", F.lit(True)) for c in cols]


def range_rules(bounds: dict[str, tuple[float, float]] = COORDINATE_BOUNDS) -> list[Rule]:
    """Coordinates: a finite number inside inclusive bounds."""
    return [
        Rule(c, "FLOAT" if c in (LATITUDE, LONGITUDE) else "INT", parsed(c).between(lo, hi))
        for c, (lo, hi) in bounds.items()
    ]


def point_rule(bounds: dict[str, tuple[float, float]] = COORDINATE_BOUNDS) -> list[Rule]:
    """The point text: VALID when the row's latitude and longitude columns lie in the box."""
    la, lo = bounds[LATITUDE], bounds[LONGITUDE]
    ok = parsed(LATITUDE).between(*la) & parsed(LONGITUDE).between(*lo)
    return [Rule(POINT, "Tuple", ok)]


def default_rules() -> list[Rule]:
    """The rule of every non-id column, in source column order."""
    rules = {r.column: r for r in
             date_rules() + time_rules() + code_rules() + presence_rules() + range_rules() + point_rule()}
    return [rules[c] for c in CELL_COLUMNS]


def rules_for(cols: list[str]) -> list[Rule]:
    """The default rules of the named columns, in the given order."""
    rules = {r.column: r for r in default_rules()}
    return [rules[c] for c in cols]


def with_statuses(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """`keep`, then for each rule's column its raw text, blank flag and status (`__status_<col>`)."""
    staged = with_parsed(df)
    return staged.select(
        *keep,
        *[F.col(r.column).alias(f"__raw_{r.column}") for r in rules],
        *[F.col(blank_name(r.column)) for r in rules],
        *[r.status().alias(f"__status_{r.column}") for r in rules],
    )


def _cell(rule: Rule, placeholders: dict[str, str], labels: dict[str, str] | None) -> Column:
    c = rule.column
    empty = F.col(blank_name(c))
    fields = [
        F.lit(c).alias("column_name"),
        F.when(empty, F.lit(placeholders[c])).otherwise(F.col(f"__raw_{c}")).alias("value"),
        F.when(empty, F.lit("Empty")).otherwise(F.lit(rule.base_type)).alias("base_type"),
    ]
    if labels is not None:
        fields.append(F.lit(labels.get(c, c)).alias("semantic_type"))
    fields.append(F.col(f"__status_{c}").alias("status"))
    return F.struct(*fields)


def validate_table(df: DataFrame, rules: list[Rule] | None = None, id_col: str = ID,
                   placeholders: dict[str, str] = PLACEHOLDERS,
                   labels: dict[str, str] | None = SEMANTIC_LABELS) -> DataFrame:
    """One report row per cell: id, column_name, value, base_type, [semantic_type,] status.

    Blank cells are NULL with base type Empty and the column's placeholder as
    value; other cells keep their raw text and the declared base type.
    Pass `labels=None` to leave out the semantic label.
    """
    rules = rules or default_rules()
    staged = with_statuses(df, rules, keep=[id_col])
    return staged.select(id_col, F.inline(F.array(*[_cell(r, placeholders, labels) for r in rules])))


def status_counts(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(column_name, status, count) over all cells, aggregated partially before the shuffle."""
    rules = rules or default_rules()
    staged = with_statuses(df, rules, keep=[])
    long = staged.select(F.inline(F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.col(f"__status_{r.column}").alias("status"))
        for r in rules
    ])))
    return long.groupBy("column_name", "status").agg(F.count(F.lit(1)).alias("count"))


def fill_placeholders(df: DataFrame, placeholders: dict[str, str] = PLACEHOLDERS) -> DataFrame:
    """Replace blank cells with their column's placeholder; other cells stay as they are."""
    return df.withColumns({
        c: F.when(blank(c), F.lit(p)).otherwise(F.col(c))
        for c, p in placeholders.items() if c in df.columns
    })


def with_invalid_columns(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add invalid_columns (names of INVALID cells, source order) and n_invalid to every row.

    `inline` keeps the list in a step of its own: a filter on it stays above that step, where it
    would else repeat the parsing of every cell for each rule.
    """
    rules = rules or default_rules()
    staged = with_statuses(df, rules, keep=df.columns)
    names = F.array(*[F.when(F.col(f"__status_{r.column}") == INVALID, F.lit(r.column)) for r in rules])
    found = F.struct(F.filter(names, lambda x: x.isNotNull()).alias("invalid_columns"))
    return staged.select(*df.columns, F.inline(F.array(found))).withColumn("n_invalid", F.size("invalid_columns"))
