"""Tests for Albers, oblique Mercator and scaled Lambert layers against published examples and forward formulas."""

import math

from parcelreach.cli import main
from parcelreach.plans.layers import load_projected_shapes
from parcelreach.schemas import GEOM
from parcelreach.sources.warehouse import Warehouse
from tests.support import gis_files
from tests.support.frames import assert_rows_equal, create_df
from tests.support.plane import box

CLARKE_1866_SPHEROID = "6378206.4,294.9786982"
METERS_PER_US_SURVEY_FOOT = 1200 / 3937


def dms_to_degrees(degrees, minutes, seconds):
    return degrees + minutes / 60 + seconds / 3600


def albers(
    parallel_1, parallel_2, origin_lat, meridian, easting=0.0, northing=0.0, unit=1.0
):
    lambert_wkt = gis_files.lambert(
        parallel_1, parallel_2, origin_lat, meridian, easting, northing, unit
    )
    return lambert_wkt.replace("Lambert_Conformal_Conic", "Albers")


def build_oblique_wkt(
    name, longitude, latitude, azimuth, scale, easting=0.0, northing=0.0, **extra_params
):
    params = {
        "Longitude_Of_Center": longitude,
        "Latitude_Of_Center": latitude,
        "Azimuth": azimuth,
    } | extra_params
    return gis_files.build_projected_wkt(
        name,
        False_Easting=easting,
        False_Northing=northing,
        Scale_Factor=scale,
        **params,
    )


def project_albers(
    delta_lon,
    latitude,
    parallel_1,
    parallel_2,
    origin_lat,
    semi_major=6378206.4,
    flattening=1 / 294.9786982,
):
    """Return the easting and northing of a point in the Albers projection."""
    e = math.sqrt(flattening * (2 - flattening))
    sines = [
        math.sin(math.radians(angle))
        for angle in (parallel_1, parallel_2, origin_lat, latitude)
    ]
    q = [
        (1 - e**2) * (s / (1 - (e * s) ** 2) + (math.atanh(e * s) / e if e else s))
        for s in sines
    ]
    m = [(1 - s**2) / (1 - (e * s) ** 2) for s in sines]
    n = sines[0] if parallel_1 == parallel_2 else (m[0] - m[1]) / (q[1] - q[0])
    rho_0, rho = (
        semi_major * math.sqrt(m[0] + n * (q[0] - q_lat)) / n for q_lat in q[2:]
    )
    return rho * math.sin(n * math.radians(delta_lon)), rho_0 - rho * math.cos(
        n * math.radians(delta_lon)
    )


def assert_loaded(warehouse, projection, cases, within):
    """Assert that each (WKT, projected point, expected lon/lat) case loads within the given absolute tolerance."""
    rows = [
        (str(i), wkt, [[[projected]]]) for i, (wkt, projected, _) in enumerate(cases)
    ] + [("missing", cases[0][0], None)]
    loaded_df = load_projected_shapes(
        create_df(warehouse.spark, f"layer string, prj string, geom {GEOM}", rows),
        warehouse,
    )
    expected = [
        (str(i), [[[lonlat]]], projection) for i, (*_, lonlat) in enumerate(cases)
    ] + [("missing", None, projection)]
    assert_rows_equal(loaded_df, expected, relative=0, absolute=within)


def test_albers_on_northern_southern_and_tangent_cones(warehouse):
    # The worked example in Snyder's manual.
    assert (
        math.dist(project_albers(21, 35, 29.5, 45.5, 23), (1885472.7, 1535925.0)) < 0.1
    )
    cases = []
    for cone in (
        (29.5, 45.5, 23.0),
        (55.0, 65.0, 50.0),
        (-18.0, -36.0, 0.0),
        (30.0, 30.0, 30.0),
    ):
        base_wkt = albers(*cone, -100.0, 1.5e6, 6e6, METERS_PER_US_SURVEY_FOOT)
        aliased_wkt = base_wkt.replace("Albers", "Albers_Conic_Equal_Area").replace(
            "Of_Origin", "of_center"
        )
        aliased_wkt = aliased_wkt.replace("Central_Meridian", "longitude_of_center")
        for wkt, spheroid in (
            (base_wkt, ()),
            (aliased_wkt, ()),
            (base_wkt.replace(CLARKE_1866_SPHEROID, "6370997,0"), (6370997, 0)),
        ):
            for delta_lon, latitude in (
                (-25.0, cone[0] - 9),
                (0.0, cone[2]),
                (3.5, cone[1] + 12),
            ):
                x, y = project_albers(delta_lon, latitude, *cone, *spheroid)
                cases.append(
                    (
                        wkt,
                        (
                            x / METERS_PER_US_SURVEY_FOOT + 1.5e6,
                            y / METERS_PER_US_SURVEY_FOOT + 6e6,
                        ),
                        (delta_lon - 100, latitude),
                    )
                )
    assert_loaded(warehouse, "albers", cases, within=1e-9)


def test_oblique_mercator_with_center_or_natural_origin(warehouse):
    # The Borneo worked example from EPSG Guidance Note 7-2.
    borneo = (115.0, 4.0, dms_to_degrees(53, 18, 56.9537), 0.99984)
    grid_angle = dms_to_degrees(53, 7, 48.3685)
    wkts = [
        build_oblique_wkt(
            "Hotine_Oblique_Mercator_Azimuth_Center",
            *borneo,
            590476.87,
            442857.65,
            rectified_grid_angle=grid_angle,
        ),
        build_oblique_wkt(
            "Rectified_Skew_Orthomorphic_Center",
            *borneo,
            590476.87,
            442857.65,
            XY_Plane_Rotation=grid_angle,
        ),
        build_oblique_wkt(
            "Hotine_Oblique_Mercator", *borneo, rectified_grid_angle=grid_angle
        ),
    ]
    control_point = (679245.73, 596562.78), (
        dms_to_degrees(115, 48, 19.8196),
        dms_to_degrees(5, 23, 14.1129),
    )
    cases = [
        (wkt.replace(CLARKE_1866_SPHEROID, "6377298.556,300.8017"), *control_point)
        for wkt in wkts
    ]
    # At its center, an unrotated grid has the stated scale and points north, regardless of the line's azimuth.
    e2 = (2 - 1 / 294.9786982) / 294.9786982
    for latitude, azimuth in (
        (57.0, 323.13),
        (57.0, -36.87),
        (45.3, 337.25556),
        (-20.0, 18.9),
        (47.0, 90.0),
    ):
        wkt = build_oblique_wkt(
            "Hotine_Oblique_Mercator_Azimuth_Center",
            -133.0,
            latitude,
            azimuth,
            0.9,
            5e6,
            -5e6,
        )
        curvature_term = 1 - e2 * math.sin(math.radians(latitude)) ** 2
        step = 0.9 * 6378206.4 * math.radians(1e-3) / math.sqrt(curvature_term)
        projected = (
            5e6 + step * math.cos(math.radians(latitude)),
            -5e6 + step * (1 - e2) / curvature_term,
        )
        cases.append((wkt, projected, (-133 + 1e-3, latitude + 1e-3)))
    assert_loaded(warehouse, "oblique_mercator", cases, within=1e-7)


def test_lambert_with_one_standard_parallel(warehouse):
    # The Jamaica worked example from EPSG Guidance Note 7-2, repeated with a different scale factor.
    base_params = {
        "False_Easting": 250000.0,
        "False_Northing": 150000.0,
        "Central_Meridian": -77,
        "Latitude_Of_Origin": 18,
    }
    variants = {
        "Lambert_Conformal_Conic_1SP": base_params,
        "Lambert_Conformal_Conic": base_params | {"Standard_Parallel_1": 18},
    }
    expected = -dms_to_degrees(76, 56, 37.26), dms_to_degrees(17, 55, 55.80)
    cases = [
        (
            gis_files.build_projected_wkt(name, Scale_Factor=k, **params),
            (250000 + k * 5966.58, 150000 - k * 7506.49),
            expected,
        )
        for name, params in variants.items()
        for k in (1.0, 1.01)
    ]
    assert_loaded(warehouse, "tangent_lambert", cases, within=1e-7)


def test_lambert_with_two_standard_parallels_applies_scale_factor(warehouse):
    base_wkt = gis_files.lambert(33.0, 45.0, 23.0, -96.0)
    scaled_wkt = base_wkt.replace(
        'PARAMETER["Central', 'PARAMETER["Scale_Factor",1.0000382],PARAMETER["Central'
    )
    projected = tuple(
        1.0000382 * coord for coord in gis_files.project(base_wkt, -75, 35)
    )
    assert_loaded(
        warehouse, "lambert", [(scaled_wkt, projected, (-75.0, 35.0))], within=1e-9
    )


def test_vertical_unit_does_not_override_horizontal_unit(warehouse):
    feet_wkt = gis_files.lambert(
        33.0, 45.0, 23.0, -96.0, unit=METERS_PER_US_SURVEY_FOOT
    )
    vertical_crs = (
        '["Heights",VDATUM["Heights"],PARAMETER["Direction",1.0],UNIT["Meter",1.0]]'
    )
    wkts = (
        f"{feet_wkt},VERTCS{vertical_crs}",
        f'COMPD_CS["Both",{feet_wkt},VERT_CS{vertical_crs}]',
        f"\ufeff{feet_wkt}\r\n",
    )
    projected = gis_files.project(feet_wkt, -75, 35)
    assert_loaded(
        warehouse,
        "lambert",
        [(wkt, projected, (-75.0, 35.0)) for wkt in wkts],
        within=1e-9,
    )


def test_incomplete_and_invalid_projections_are_reported(spark, warehouse):
    albers_wkt = albers(29.5, 45.5, 23.0, -96.0)
    oblique_wkt = build_oblique_wkt(
        "Hotine_Oblique_Mercator", -86.0, 45.3, 337.25, 0.9996
    )
    invalid_wkts = [
        albers_wkt.replace("Parallel_2", "Other"),
        albers_wkt.replace("45.5", "-29.5"),
        albers_wkt.replace("45.5", "150.5"),
    ]
    invalid_wkts += [
        albers_wkt.replace(CLARKE_1866_SPHEROID, "6378206.4,1"),
        albers_wkt.replace("Albers", "Robinson"),
    ]
    invalid_wkts += [
        oblique_wkt.replace("Azimuth", "Other"),
        oblique_wkt.replace("337.25", "157.25"),
        oblique_wkt.replace("0.9996", "0"),
    ]
    rows = [("bad", wkt, [[[(0, 0)]]]) for wkt in invalid_wkts]
    assert load_projected_shapes(
        create_df(spark, f"layer string, prj string, geom {GEOM}", rows), warehouse
    ).isEmpty()
    assert_rows_equal(
        warehouse.read("unprojected_layers"), [("bad", wkt, 1) for wkt in invalid_wkts]
    )


def test_loads_zipped_statewide_albers_layer(spark, tmp_path):
    ring = box(-99.0, 30.0, -98.0, 31.0)[::-1]
    cone = (27.5, 35.0, 18.0)
    records = [(("07001",), [[project_albers(x + 100, y, *cone) for x, y in ring]])]
    files = gis_files.layer("county", ["GEOID"], records, prj=None) | {
        "county.prj": albers(*cone, -100.0)
    }
    (tmp_path / "a.zip").write_bytes(gis_files.zipped(files))
    (tmp_path / "zips.csv").write_text(
        "archive_name,layer_kind,src,fetched_at\na.zip,county,,2024-03-01\n"
    )
    main(
        [
            "boundaries",
            "--zips",
            str(tmp_path),
            f"{tmp_path}/zips.csv",
            "--warehouse",
            f"{tmp_path}/tables",
        ]
    )
    assert_rows_equal(
        Warehouse(spark, f"{tmp_path}/tables").read("boundaries").select("geom"),
        [([[ring]],)],
    )
