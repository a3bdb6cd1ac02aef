"""Writer for GeoParquet 1.1, which desktop GIS applications can open directly."""

import json
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.wkb import to_wkb
from parcelreach.sources.files import Folder, TaskStorage
from parcelreach.sources.listing import register_file_names
from parcelreach.workspace import snapshot

GEOMETRY = "geometry"

# With no CRS specified, coordinates default to longitude and latitude.
_GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": GEOMETRY,
    "columns": {GEOMETRY: {"encoding": "WKB", "geometry_types": ["MultiPolygon"]}},
}


def write_geoparquet(
    parcels_df: DataFrame, numeric_cols: Sequence[str], folder: str
) -> None:
    """Write one file per ``src`` and ``file`` number. There is no shuffle, so each file must be in one partition.

    ``geom`` becomes the geometry column, and the ``numbers`` array is expanded into ``numeric_cols``. Spark's writer
    cannot add GeoParquet metadata, so each task streams its files through the Arrow writer. Files from earlier runs
    are overwritten, with zero rows if they no longer have data.
    """
    root_uri = Folder(parcels_df.sparkSession, folder).uri
    storage = TaskStorage()

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            for name in batch["file_name"].unique():
                rows = batch.filter(
                    pc.and_(
                        pc.equal(batch["file_name"], name), batch["numbers"].is_valid()
                    )
                )
                values = (
                    rows["numbers"]
                    .flatten()
                    .to_numpy()
                    .reshape(rows.num_rows, len(numeric_cols))
                )
                base = rows.drop_columns(
                    ["file_name", "numbers", "geom"]
                ).append_column(GEOMETRY, to_wkb(rows["geom"]))
                yield name.as_py(), pa.record_batch(
                    [*base.columns, *values.T], [*base.column_names, *numeric_cols]
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_batches in groupby(split_by_file(batches), itemgetter(0)):
            _, first_batch = next(file_batches)
            with (
                storage.create(f"{root_uri}/{name}") as stream,
                pq.ParquetWriter(
                    stream,
                    first_batch.schema.with_metadata(
                        {"geo": json.dumps(_GEO_METADATA)}
                    ),
                ) as writer,
            ):
                writer.write_batch(first_batch)
                for _, batch in file_batches:
                    writer.write_batch(batch)
        return iter(())

    file_name = F.format_string(
        "county-%s/part-%05d.parquet", F.url_encode("src"), "file"
    )
    output_df = parcels_df.withColumn("file_name", file_name).drop("file")
    current_df = snapshot(output_df.select("file_name").distinct())
    stale_df = register_file_names(
        current_df, folder, r"county-[^/]*/part-\d+\.parquet"
    ).subtract(current_df)
    for df in (
        output_df.sortWithinPartitions("file_name"),
        output_df.limit(0).unionByName(stale_df, True),
    ):
        df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
            "append"
        ).save()
