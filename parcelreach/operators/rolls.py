"""Parse county tax roll lines into account records.

Each parser filters the lines to its own layouts, skips malformed lines and returns the columns
``src``, ``file_name``, ``line_no``, ``tax_id``, ``use_code`` and ``units``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.accounts import (
    is_residential,
    parse_units,
    normalize_roll_tax_id,
    use_code,
)
from parcelreach.functions.evaluation import evaluate_columns_once, expand_struct_once
from parcelreach.workspace import snapshot


class TabLayout(NamedTuple):
    """Layout of an unquoted tab-separated file, with zero-based field indexes."""

    fields: int
    id_at: int = 0
    code_at: int = 1
    units_at: int | None = None


class FixedWidthLayout(NamedTuple):
    """Layout of a fixed-width file, with zero-based, end-exclusive character spans."""

    id_span: tuple[int, int]
    code_span: tuple[int, int]


class _LineParser(NamedTuple):
    """SQL expressions that split a line into ``fields``, extract its ID, code and units, and validate it."""

    fields: str
    id_cell: str
    code_cell: str
    units_cell: str
    valid: str


# The formats in which counties deliver their rolls.
TAB_LAYOUTS = {
    "tab37": TabLayout(fields=37, units_at=32),
    "tab31": TabLayout(fields=31),
}
FIXED_WIDTH_LAYOUTS = {
    "wide": FixedWidthLayout((546, 596), (2741, 2751)),
    "narrow": FixedWidthLayout((0, 12), (63, 65)),
}
REPORT_HEADER_MARKERS = ("Effective Acres", "Imp HS:", "Market:")
REPORT_CODES_MARKERS = ("State Codes: ", "Map ID:")

LINES_PER_BLOCK = 65536

_LINE_KEY = ("src", "file_name", "line_no")
# Matches a leading comma and captures the field, including any quotes. Possessive quantifiers prevent backtracking.
_QUOTED_FIELDS_SQL = (
    """regexp_extract_all(',' || line_text, r',((?:"[^"]*+")*+[^,]*+)', 1)"""
)
_UNQUOTE_SQL = r"""if(startswith({0}, '"'), replace(regexp_replace({0}, r'^"|"\z', ''), '""', '"'), {0})"""
_CSV_PARSER = _LineParser(
    _QUOTED_FIELDS_SQL,
    _UNQUOTE_SQL.format("get(fields, id_at)"),
    _UNQUOTE_SQL.format("get(fields, code_at)"),
    "NULL",
    valid="line_no != 1 AND line_text != '' AND id_at < size(fields) AND code_at < size(fields)",
)

# SQL expressions on ``line_text`` that split a CSV line into fields and detect an account header in a printed report.
CSV_FIELDS_SQL = (
    f"transform({_QUOTED_FIELDS_SQL}, field -> {_UNQUOTE_SQL.format('field')})"
)
IS_REPORT_HEADER_SQL = " AND ".join(
    f"contains(line_text, '{marker}')" for marker in REPORT_HEADER_MARKERS
)


def parse_tab_records(
    lines: DataFrame, layouts: dict[str, TabLayout] = TAB_LAYOUTS
) -> DataFrame:
    """Parse one record per tab-separated line whose field count matches its layout."""
    return _normalize_records(
        _parse_lines(
            lines, {name: _build_tab_parser(layout) for name, layout in layouts.items()}
        )
    )


def parse_fixed_width_records(
    lines: DataFrame, layouts: dict[str, FixedWidthLayout] = FIXED_WIDTH_LAYOUTS
) -> DataFrame:
    """Parse one record per fixed-width line that has a use code."""
    return _normalize_records(
        _parse_lines(
            lines,
            {
                name: _build_fixed_width_parser(layout)
                for name, layout in layouts.items()
            },
        )
    )


def parse_csv_records(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Parse one record per CSV line that includes the ID and code columns named in its county's settings."""
    return _normalize_records(
        _parse_lines(_with_csv_column_indexes(lines, sources), {"csv": _CSV_PARSER})
    )


def parse_report_records(
    lines: DataFrame, sources: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse one record per account in a printed report, using its first residential code or else its first code."""
    return _normalize_records(_parse_report_cells(lines, sources, lines_per_block))


def roll_records(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Parse the records of all layouts, including non-residential records.

    The lines are scanned three times: for the CSV headers, for the printed reports, and for all other layouts.
    """
    parsers = {
        name: _build_tab_parser(layout) for name, layout in TAB_LAYOUTS.items()
    } | {"csv": _CSV_PARSER}
    parsers |= {
        name: _build_fixed_width_parser(layout)
        for name, layout in FIXED_WIDTH_LAYOUTS.items()
    }
    single_line_records = _parse_lines(
        _with_csv_column_indexes(lines, sources), parsers
    )
    return _normalize_records(
        single_line_records.unionByName(
            _parse_report_cells(lines, sources, LINES_PER_BLOCK)
        )
    )


def filter_residential(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the records with a residential use code. Counties without settings use the standard rule."""
    records_with_rule = _with_code_rule(records, sources)
    return records_with_rule.filter(
        is_residential(F.col("use_code"), F.col("code_rule"))
    ).drop("code_rule")


def _normalize_records(cells: DataFrame) -> DataFrame:
    normalized_columns = evaluate_columns_once(
        tax_id=normalize_roll_tax_id("id_cell"),
        use_code=use_code("code_cell"),
        units=parse_units("units_cell"),
    )
    return cells.select(*_LINE_KEY, normalized_columns)


def _cells(
    lines: DataFrame,
    id_cell: str,
    code_cell: str,
    units_cell: str = "NULL",
    valid: str = "true",
) -> DataFrame:
    """Extract the raw ID, code and units from each valid line."""
    cells_sql = f"{id_cell} AS id_cell, {code_cell} AS code_cell, string({units_cell}) AS units_cell, {valid} AS valid"
    return (
        lines.select(*_LINE_KEY, expand_struct_once(F.expr(f"struct({cells_sql})")))
        .filter("valid")
        .drop("valid")
    )


def _parse_lines(lines: DataFrame, parsers: dict[str, _LineParser]) -> DataFrame:
    """Parse each line with the parser for its layout, handling all layouts in a single scan."""

    def build_layout_case(expressions: tuple[str, ...]) -> str:
        return f"CASE layout {' '.join(f'WHEN {name!r} THEN {sql}' for name, sql in zip(parsers, expressions))} END"

    fields_sql, *cell_exprs = map(build_layout_case, zip(*parsers.values()))
    return _cells(
        lines.filter(F.col("layout").isin(*parsers)).selectExpr(
            "*", f"{fields_sql} AS fields"
        ),
        *cell_exprs,
    )


def _build_tab_parser(layout: TabLayout) -> _LineParser:
    cell_exprs = (
        "NULL" if index is None else f"get(fields, {index})"
        for index in (layout.id_at, layout.code_at, layout.units_at)
    )
    return _LineParser(
        r"split(line_text, '\t')", *cell_exprs, valid=f"size(fields) = {layout.fields}"
    )


def _build_fixed_width_parser(layout: FixedWidthLayout) -> _LineParser:
    id_cell, code_cell = (
        f"substring(line_text, {start + 1}, {end - start})" for start, end in layout
    )
    return _LineParser(
        "NULL",
        id_cell,
        code_cell,
        "NULL",
        valid=rf"{code_cell} RLIKE r'\P{{IsWhite_Space}}'",
    )


def _with_csv_column_indexes(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ID and code column indexes from each CSV file's header to its lines."""

    def build_last_index_sql(name: str) -> str:
        return f"int(size(names) - nullif(array_position(reverse(names), roll_{name}_column), 0)) AS {name}_at"

    headers = lines.filter("layout = 'csv' AND line_no = 1").selectExpr(
        "src", "file_name", f"{CSV_FIELDS_SQL} AS names"
    )
    column_indexes = headers.join(sources, "src").selectExpr(
        "src", "file_name", build_last_index_sql("id"), build_last_index_sql("code")
    )
    # Materialize the indexes so that Spark knows their size and can broadcast them instead of shuffling the lines.
    return lines.join(snapshot(column_indexes), ["src", "file_name"], "left")


def _parse_report_cells(
    lines: DataFrame, sources: DataFrame, lines_per_block: int
) -> DataFrame:
    """Forward-fill each account header to its code lines without sorting a whole file in one task.

    Each block of lines is first aggregated to one partial result per record. Only a block's first and last partial
    records can span blocks, so only those two get a null ``lane`` and are merged at the file level.
    """
    start_marker, end_marker = REPORT_CODES_MARKERS
    codes_text = F.regexp_extract(
        "line_text", rf"(?s){start_marker}(.*?)\p{{IsWhite_Space}}{end_marker}", 1
    )
    residential_codes = F.filter(
        "codes", lambda code: is_residential(code, F.col("code_rule"))
    )
    report_lines = lines.filter(
        f"layout = 'report' AND (contains(line_text, '{start_marker}') OR {IS_REPORT_HEADER_SQL})"
    )
    parsed_lines = (
        _with_code_rule(report_lines, sources)
        .withColumn(
            "codes", F.array_compact(F.transform(F.split(codes_text, ","), use_code))
        )
        .withColumns(
            {
                "home": F.get(residential_codes, 0),
                "is_header": F.expr(IS_REPORT_HEADER_SQL),
            }
        )
        .selectExpr(
            *_LINE_KEY,
            f"line_no DIV {lines_per_block} AS block",
            "if(is_header, line_no, NULL) AS header",
            r"if(is_header, regexp_extract(line_text, r'\P{IsWhite_Space}+', 0), NULL) AS account",
            """if(is_header OR size(codes) = 0, NULL,
                  struct(home IS NULL AS is_other, line_no, coalesce(home, get(codes, 0)) AS code)) AS choice""",
        )
    )
    record_aggs = F.expr("max(account) AS account"), F.expr("min(choice) AS choice")
    partial_records = (
        parsed_lines.selectExpr(
            "*",
            "max(header) OVER (PARTITION BY src, file_name, block ORDER BY line_no) AS record",
            "max(header) OVER (PARTITION BY src, file_name, block) AS last_record",
        )
        .groupBy(
            "src",
            "file_name",
            "block",
            "record",
            F.expr("if(record < last_record, block, NULL) AS lane"),
        )
        .agg(*record_aggs)
    )
    records = (
        partial_records.selectExpr(
            "*",
            "max(record) OVER (PARTITION BY src, file_name, lane ORDER BY block, record) AS line_no",
        )
        .groupBy(*_LINE_KEY, "lane")
        .agg(*record_aggs)
    )
    return _cells(
        records,
        "account",
        "choice.code",
        valid="line_no IS NOT NULL AND choice IS NOT NULL",
    )


def _with_code_rule(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(sources.select("src", "code_rule"), "src", "left")
