"""The ``shapefile`` data source, which reads all layers under a folder as one table with typed attribute columns.

The schema is inferred from the attribute table headers. ``read_layers`` pushes down filters on ``layer`` and
``record_no`` to skip non-matching layers and runs of records. As with any data source, planning happens in a single
process; if there are too many layers for it to list, use ``parcelreach.sources.shapefiles``.
"""

import math
import operator
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from parcelreach.functions.evaluation import expand_struct_once
from parcelreach.functions.fields import DATE_PATTERN, BOOLEAN_VALUES, column_names
from parcelreach.schemas import GEOM_TYPE
from parcelreach.sources.files import Folder, TaskStorage
from parcelreach.sources.shapefiles import (
    RECORDS_PER_RUN,
    check_runs,
    decode_run,
    plan_runs,
)

_BASE_COLUMNS = {
    "layer": StringType(),
    "record_no": LongType(),
    "prj": StringType(),
    "geom": GEOM_TYPE,
}
_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (StringType(), LongType(), DoubleType(), DateType(), BooleanType())
}
# Predicates that test whether a layer name matches a filter value.
_NAME_PREDICATES = {
    datasource.EqualTo: operator.eq,
    datasource.In: lambda name, names: name in names,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
# Predicates that test whether any record number in a range matches a filter value.
_RANGE_PREDICATES = {
    datasource.EqualTo: operator.contains,
    datasource.In: lambda record_range, values: any(
        value in record_range for value in values
    ),
    datasource.GreaterThan: lambda record_range, value: record_range[-1] > value,
    datasource.GreaterThanOrEqual: lambda record_range, value: record_range[-1]
    >= value,
    datasource.LessThan: lambda record_range, value: record_range[0] < value,
    datasource.LessThanOrEqual: lambda record_range, value: record_range[0] <= value,
}


def read_layers(
    spark: SparkSession, folder: str, condition: Column | str = "true"
) -> DataFrame:
    """Read records matching ``condition`` as ``layer``, ``record_no``, ``prj``, raw ``geom`` and attribute columns.

    ``layer`` is the .shp path relative to the folder. Attributes missing from a layer are null. Conflicting attribute
    types are widened to double if all are numeric, and to string otherwise. An unreadable layer raises an error.

    Spark stores a Python data source's pushed filters on the loaded table rather than on the query, so each call
    reloads the source and blocks pushdown of any later filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ShapefileSource)
    records_df = spark.read.load(
        Folder(spark, folder).uri, ShapefileSource.name(), pushdown=True
    )
    return records_df.where(condition).select(expand_struct_once(F.struct("*")))


class ShapefileSource(datasource.DataSource):
    """Data source for the shapefiles under the folder URI given by the ``path`` option.

    The ``pushdown`` option is safe only if every query on the loaded table uses the same filter.
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> StructType:
        types_by_column = defaultdict(set)
        for run in (
            run
            for run in _iter_runs(self.options["path"], lambda _: True)
            if run.get("first_record") == 1
        ):
            for name, (*_, type_name) in _get_fields_by_column(run).items():
                types_by_column[name].add(type_name)
        columns = _BASE_COLUMNS | {
            name: _TYPES[_common_type(types)] for name, types in types_by_column.items()
        }
        return StructType([StructField(name, dtype) for name, dtype in columns.items()])

    def reader(self, schema: StructType) -> "_LayerReader":
        return _LayerReader(
            self.options["path"], schema, self.options.get("pushdown") == "true"
        )


class _LayerReader(datasource.DataSourceReader):
    def __init__(self, folder: str, schema: StructType, pushdown: bool):
        self._folder = folder
        self._schema = schema
        self._pushdown = pushdown
        self._on_names, self._on_ranges = [], []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        candidates = filters if self._pushdown else []
        self._on_names = [
            f
            for f in candidates
            if type(f) in _NAME_PREDICATES and f.attribute == ("layer",)
        ]
        self._on_ranges = [
            f
            for f in candidates
            if type(f) in _RANGE_PREDICATES and f.attribute == ("record_no",)
        ]
        return [f for f in filters if f not in self._on_names]

    def partitions(self) -> list[datasource.InputPartition]:
        """Group the runs matching the pushed filters into input partitions. Small layers share a partition."""
        groups, record_count = [[]], 0
        for run in _iter_runs(
            self._folder,
            lambda name: all(
                _NAME_PREDICATES[type(f)](name, f.value) for f in self._on_names
            ),
        ):
            _raise_if_unreadable(run)
            record_range = range(
                run["first_record"], run["first_record"] + run["records"]
            )
            if record_range and all(
                _RANGE_PREDICATES[type(f)](record_range, f.value)
                for f in self._on_ranges
            ):
                if record_count >= RECORDS_PER_RUN:
                    groups, record_count = [*groups, []], 0
                groups[-1].append(run)
                record_count += len(record_range)
        return list(map(datasource.InputPartition, groups))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        storage = TaskStorage()
        schema = to_arrow_schema(self._schema)
        for run in check_runs(storage, partition.value):
            _raise_if_unreadable(run)
            encoding = "utf-8" if run["is_utf8"] else "cp1252"
            for columns in decode_run(storage, run):
                rows = columns.pop("cells").to_pylist()
                columns |= {
                    name: pa.array([run[name]] * len(rows), pa.string())
                    for name in ("layer", "prj")
                }
                for name, (_, start, width, _) in _get_fields_by_column(run).items():
                    type_name = self._schema[name].dataType.simpleString()
                    cells = (
                        row[start - 1 : start - 1 + width]
                        .decode(encoding, "replace")
                        .strip(" ")
                        for row in rows
                    )
                    columns[name] = pa.array(
                        [_parse_value(cell, type_name) for cell in cells],
                        schema.field(name).type,
                    )
                arrays = [
                    columns.get(field.name, pa.nulls(len(rows))).cast(field.type)
                    for field in schema
                ]
                yield pa.record_batch(arrays, schema=schema)


def _iter_runs(folder: str, layer_filter: Callable[[str], bool]) -> Iterator[dict]:
    """Iterate in order over the runs of layers matching ``layer_filter``. Only those layers' headers are read."""
    storage = TaskStorage()
    parts_by_stem = defaultdict(dict)
    prefixes = [""]
    for prefix in prefixes:
        for entry in storage.entries(f"{folder}/{prefix}"):
            name = prefix + entry.base_name
            if not entry.is_file:
                prefixes.append(f"{name}/")
            elif not name.lower().endswith(".shp") or layer_filter(name):
                parts_by_stem[name[:-4].lower()][name] = {
                    "uri": f"{folder}/{name}",
                    "offset": 0,
                    "size": entry.size,
                }
    return plan_runs(
        storage,
        RECORDS_PER_RUN,
        ({"parts": parts} for _, parts in sorted(parts_by_stem.items())),
    )


def _raise_if_unreadable(run: dict) -> None:
    if "problem" in run:
        raise ValueError(f"{run['layer']}: {run['problem']}")


def _get_fields_by_column(run: dict) -> dict[str, tuple]:
    return dict(
        zip(
            column_names((field[0] for field in run["fields"]), _BASE_COLUMNS),
            run["fields"],
        )
    )


def _common_type(type_names: set[str]) -> str:
    return (
        min(type_names)
        if len(type_names) == 1
        else "double" if type_names == {"bigint", "double"} else "string"
    )


def _parse_value(text: str, type_name: str) -> object:
    """Parse a string as the given type, following the same rules as ``cast_cell``."""
    if type_name == "string":
        return text or None
    if type_name == "boolean":
        return BOOLEAN_VALUES.get(text)
    with suppress(ValueError):
        if type_name == "date":
            return (match := re.fullmatch(DATE_PATTERN, text)) and date(
                *map(int, match.groups())
            )
        if text.strip().isascii() and "_" not in text:
            number = int(text) if type_name == "bigint" else float(text)
            return number if math.isfinite(number) else None
    return None
