"""End-to-end CLI tests, from raw input files to published reports."""

import csv

import pytest

from parcelreach.cli import main
from parcelreach.settings import (
    ADULT_TOTAL,
    DEGREE_HOLDERS,
    POVERTY_BANDS,
    POVERTY_TOTAL,
    WORKING_AGE,
)
from parcelreach.sources.shapefiles import read_shapefiles
from parcelreach.sources.warehouse import Warehouse
from tests.support import gis_files
from tests.support.frames import assert_rows_equal
from tests.support.plane import box
from tests.support.town import feature, format_roll_lines

# A residential parcel inside the campus isochrone, one three times as large outside it, and a commercial parcel.
PARCEL_GEOMS = {
    "R1": box(-90, 22, -89.999, 22.001),
    "R2": box(-89.95, 22, -89.947, 22.001),
    "R3": box(-90, 22.002, -89.999, 22.003),
}


def build_parcel_layer():
    records = [((account,), [ring[::-1]]) for account, ring in PARCEL_GEOMS.items()]
    return gis_files.layer(
        "lots", ["ACCT"], records, gis_files.lambert(21.5, 23.5, 20.0, -91.0)
    )


def test_study_runs_end_to_end_from_zip_and_csv_files(spark, tmp_path, capsys):
    measures = (
        *WORKING_AGE,
        POVERTY_TOTAL,
        *POVERTY_BANDS,
        ADULT_TOTAL,
        *DEGREE_HOLDERS,
    )
    roll = "\r\n".join(
        format_roll_lines("narrow", zip(PARCEL_GEOMS, ("A1", "B2", "F1"), (1, 1, 1)))
    )
    tract = [(("07001000001", "07", "001"), [box(-90.1, 21.9, -89.9, 22.1)[::-1]])]
    files = {
        "sources.csv": "src,active,msa,fips,id_field,id_pad,has_roll\nelm,true,true,07001,ACCT,13,true\n",
        "campuses.csv": "unitid_ipeds,opeid8,Campus Name,zip,sector,campus_type,Latitude,Longitude,AccuracyScore\r\n"
        '1,09,Elm College,,Public 2-year,Main,22,-90,"1"\r\n\r\n',
        "measures.csv": f"geo_id,tract,{','.join(measures)}\n1400000US07001000001,1{',100' * len(measures)}\n",
        "zips.csv": "archive_name,layer_kind,src,fetched_at\nelm.zip,parcel,elm,2024-03-01\nt.zip,tract,,2024-03-01\n"
        "c.zip,county,,2024-03-01\ntaxes.zip,roll,elm,2024-03-01\n",
        "downloads.csv": "src,layer_name,roll_archive,roll_member,layout\n"
        "elm,lots.shp,taxes.zip,out/ACCOUNTS.DAT,narrow\n",
        "zips/elm.zip": gis_files.zipped(build_parcel_layer()),
        "zips/taxes.zip": gis_files.zipped({"out/ACCOUNTS.DAT": roll}),
        "zips/c.zip": gis_files.zipped(
            gis_files.layer(
                "county", ["GEOID", "NAME"], [(("07001", "Elm"), tract[0][1])]
            )
        ),
        "zips/t.zip": gis_files.zipped(
            gis_files.layer("tracts", ["GEOID", "STATEFP", "COUNTYFP"], tract)
        ),
        "polygons/otp/1-09-walk-30.geojson": feature(
            [[box(-90.01, 21.99, -89.99, 22.01)]]
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )

    def run_cli(command):
        main(
            [
                arg.replace("~", str(tmp_path))
                for arg in f"{command} --warehouse ~/tables".split()
            ]
        )

    run_cli(
        "rebuild --sources-csv ~/sources.csv --campus-csv ~/campuses.csv --survey-csv ~/measures.csv"
        " --zips ~/zips ~/zips.csv --downloads-csv ~/downloads.csv --polygons ~/polygons --reports ~/reports"
    )
    _, *lines = (
        (tmp_path / "reports/population_pub2y_main_walk_30.tsv")
        .read_text()
        .splitlines()
    )
    assert [float(line.split("\t")[-1]) for line in lines] == pytest.approx([1, 0.25])
    assert_rows_equal(
        Warehouse(spark, str(tmp_path / "tables"))
        .read("campuses")
        .select("accuracyscore"),
        [(1.0,)],
    )

    main(["check", "--reports", str(tmp_path / "reports")])
    assert "rows_45" in capsys.readouterr().out

    run_cli("directory --output ~/directory")
    texts = (file.read_text() for file in tmp_path.glob("directory/*.csv"))
    [campus] = [row for text in texts for row in csv.DictReader(text.splitlines())]
    assert (campus["campus_name"], campus["county_name"], campus["tract"]) == (
        "Elm College",
        "Elm",
        "07001000001",
    )
    run_cli("export --output ~/export")
    assert len(list(tmp_path.glob("export/county-elm/*.parquet"))) == 1
    run_cli("audit")
    run_cli("refresh --withdraw elm --reports ~/reports --dry-run")
    assert "|elm|true|0|2|2|0|0|0|0|0|" in capsys.readouterr().out.replace(" ", "")
    assert (
        len(
            (tmp_path / "reports/population_pub2y_main_walk_30.tsv")
            .read_text()
            .splitlines()
        )
        == 3
    )
    run_cli("refresh --withdraw elm --reports ~/reports --max-loss 0.1")
    assert (
        len(
            (tmp_path / "reports/population_pub2y_main_walk_30.tsv")
            .read_text()
            .splitlines()
        )
        == 1
    )


def test_reads_unzipped_shapefiles(spark, tmp_path):
    (tmp_path / "elm").mkdir()
    for name, content in build_parcel_layer().items():
        (tmp_path / "elm" / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    records = read_shapefiles(spark, str(tmp_path)).select(
        "archive_name", "field_values", "geom"
    )
    assert_rows_equal(
        records,
        [("elm", [account], [[ring[::-1]]]) for account, ring in PARCEL_GEOMS.items()],
    )


def test_stages_layers_and_queries_bounding_box(spark, town, tmp_path, capsys):
    for command in (
        f"stage --data {town}",
        "layer parcel_0.zip Lots.shp --output ~/layer",
        f"index --data {town}",
        "window -180 -90 180 90 --output ~/window",
    ):
        args = f"{command} --warehouse ~/tables".split()
        main(
            [
                arg.replace("parcel_0", "parcel 0").replace("~", str(tmp_path))
                for arg in args
            ]
        )
    assert "distinct_values" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/layer").columns == [
        "record_no",
        "acct",
        "use",
        "owner",
        "geom",
    ]
    assert spark.read.parquet(f"{tmp_path}/window").count() > 100


def test_lists_queries_and_writes_query_result(
    spark, data_dir, truth, tmp_path, capsys
):
    main(["list"])
    assert "region_population: The metro region's" in capsys.readouterr().out
    main(
        [
            "query",
            "region_population",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [tuple(truth.region_totals)]
    )
