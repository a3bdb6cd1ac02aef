"""Reproject layers to longitude and latitude. Incomplete projection definitions are never inferred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.functions.albers import albers_constants, from_albers
from parcelreach.functions.evaluation import evaluate_columns_once
from parcelreach.functions.geo import has_geom
from parcelreach.functions.oblique_mercator import (
    from_oblique_mercator,
    oblique_mercator_constants,
)
from parcelreach.functions.transverse_mercator import (
    from_transverse_mercator,
    transverse_mercator_constants,
)
from parcelreach.kernels.projection import to_degrees
from parcelreach.operators.batches import apply_kernel
from parcelreach.schemas import GEOM
from parcelreach.workspace import snapshot

_NUMBER_PATTERN = r"([-+0-9.e]+)[,\]]"
_WHITESPACE_PATTERN = r"[\s\uFEFF]+"
# A vertical CRS, which has its own unit, may follow the horizontal CRS, either standalone or in a compound CRS.
_VERTICAL_CRS_PATTERN = r'^compd_cs\["[^"]*",|,vert_?cs\[.*'
# Maps each projection parameter to its aliases in well-known text (WKT).
_WKT_PARAMETERS = {
    "false_easting": "false_easting",
    "false_northing": "false_northing",
    "central_meridian": "central_meridian|longitude_of_center",
    "latitude_of_origin": "latitude_of_origin|latitude_of_center",
    "standard_parallel_1": "standard_parallel_1",
    "standard_parallel_2": "standard_parallel_2",
    "scale_factor": "scale_factor",
    "azimuth": "azimuth",
    "grid_angle": "rectified_grid_angle|xy_plane_rotation",
}
_IS_VALID_CONE_SQL = (
    "standard_parallel_1 + standard_parallel_2 != 0"
    " AND greatest(abs(standard_parallel_1), abs(standard_parallel_2)) < 90"
)
_IS_TANGENT_SQL = (
    "scale_factor > 0 AND latitude_of_origin != 0 AND standard_parallel_2 IS NULL"
    " AND coalesce(standard_parallel_1, latitude_of_origin) = latitude_of_origin"
)
_HAS_CENTRE_ORIGIN_SQL = """wkt RLIKE 'projection."[a-z_]*_center"'"""
# Projections with a latitude of origin, mapped to their WKT name pattern and additional parameter constraints.
_PROJECTION_KINDS = {
    "transverse_mercator": ("transverse_mercator|gauss_kruger", "scale_factor > 0"),
    "lambert": (
        "lambert_conformal_conic(_2sp)?",
        f"{_IS_VALID_CONE_SQL} AND coalesce(scale_factor, 1) > 0",
    ),
    "tangent_lambert": ("lambert_conformal_conic(_1sp)?", _IS_TANGENT_SQL),
    "albers": (
        "albers(_conic_equal_area)?",
        f"{_IS_VALID_CONE_SQL} AND coalesce(scale_factor, 1) = 1",
    ),
    "oblique_mercator": (
        "(hotine_oblique_mercator(_azimuth)?|rectified_skew_orthomorphic)(_natural_origin|_center)?",
        "scale_factor > 0 AND cos(radians(azimuth)) > -1e-9",
    ),
}


def with_crs(layers: DataFrame) -> DataFrame:
    """Replace the WKT column ``prj`` with a parsed ``crs`` struct, which is null if invalid or unsupported.

    ``crs.kind`` is 'geographic', 'lambert' (conformal conic with two standard parallels), 'tangent_lambert' (with
    one), 'albers', 'transverse_mercator', 'oblique_mercator' (with a northward azimuth) or 'web_mercator'. If a row
    sets ``projections``, a space-separated allowlist of these kinds, any other kind yields null.
    """

    def extract_number_sql(prefix_pattern: str) -> str:
        return f"try_cast(regexp_extract(wkt, r'{prefix_pattern}{_NUMBER_PATTERN}', 1) AS double)"

    parameter_exprs = {
        "axis": extract_number_sql(r'spheroid\["[^"]*",'),
        "flattening": "coalesce(try_divide(1D, "
        + extract_number_sql(r'spheroid\["[^"]*",[^,]*,')
        + "), 0D)",
        # The first unit is the angular unit of the base geographic CRS; the linear unit comes after it.
        "unit": extract_number_sql(r'unit\[.*unit\["[^"]*",'),
        **{
            name: extract_number_sql(rf'parameter\["(?:{aliases})",')
            for name, aliases in _WKT_PARAMETERS.items()
        },
    }
    angular_unit = extract_number_sql(r'unit\["[^"]*",')
    prime_meridian = extract_number_sql(r'primem\["[^"]*",')
    when_clauses = (
        f"""WHEN wkt RLIKE 'projection."({aliases})"' AND {condition} THEN '{kind}'"""
        for kind, (aliases, condition) in _PROJECTION_KINDS.items()
    )
    kind_sql = f"""
        CASE WHEN length(replace(wkt, '[')) != length(replace(wkt, ']')) THEN NULL
             WHEN (abs({angular_unit} - radians(1)) < 1e-9 AND coalesce({prime_meridian}, 0) = 0) IS NOT TRUE THEN NULL
             WHEN startswith(wkt, 'geogcs[') THEN 'geographic'
             WHEN (startswith(wkt, 'projcs[') AND axis > 0 AND unit > 0) IS NOT TRUE THEN NULL
             WHEN flattening < 0 OR flattening >= 1 THEN NULL
             WHEN false_easting + false_northing + central_meridian IS NULL THEN NULL
             WHEN contains(wkt, 'projection["mercator_auxiliary_sphere"') THEN 'web_mercator'
             WHEN latitude_of_origin IS NULL THEN NULL
             {" ".join(when_clauses)} END"""
    is_allowed = "true"
    if "projections" in layers.columns:
        is_allowed = "coalesce(trim(projections), '') = '' OR array_contains(split(projections, ' '), kind)"
    constants = (
        F.when(
            F.col("kind") == "transverse_mercator", transverse_mercator_constants()
        ).alias("zone"),
        F.when(F.col("kind") == "albers", albers_constants()).alias("cone"),
        F.when(
            F.col("kind") == "oblique_mercator",
            oblique_mercator_constants(_HAS_CENTRE_ORIGIN_SQL),
        ).alias("line"),
    )
    crs = F.when(
        F.isnotnull("kind") & F.expr(is_allowed),
        F.struct("kind", *parameter_exprs, *constants),
    )
    return (
        layers.withColumn(
            "wkt",
            F.regexp_replace(
                F.lower(F.regexp_replace("prj", _WHITESPACE_PATTERN, "")),
                _VERTICAL_CRS_PATTERN,
                "",
            ),
        )
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in parameter_exprs.items()))
        .selectExpr("*", f"{kind_sql} AS kind")
        .select(
            *(name for name in layers.columns if name != "prj"),
            evaluate_columns_once(crs=crs),
        )
    )


def parse_distinct_projections(records: DataFrame) -> DataFrame:
    """Return each distinct usable ``prj`` with its ``crs``, so that each WKT string is parsed only once."""
    distinct_wkt = records.select("prj").distinct().withColumn("text", F.col("prj"))
    return snapshot(
        with_crs(distinct_wkt)
        .filter("crs IS NOT NULL")
        .withColumnRenamed("text", "prj")
    )


def reproject(records: DataFrame) -> DataFrame:
    """Reproject ``geom`` to degrees and replace ``crs`` with ``crs_kind``. No datum shift is applied."""
    inverses = {
        "zone": from_transverse_mercator,
        "cone": from_albers,
        "line": from_oblique_mercator,
    }
    series_geom = F.coalesce(
        *(
            F.when(F.isnotnull(f"crs.{field}"), inverse("geom", "crs"))
            for field, inverse in inverses.items()
        )
    )
    has_series = F.greatest(*(F.isnotnull(f"crs.{field}") for field in inverses))
    kernel_geom = apply_kernel(
        to_degrees,
        GEOM,
        F.when(~has_series, F.col("geom")),
        F.col("crs").dropFields(*inverses),
    )
    geom_degrees = F.when(has_series, F.when(has_geom(), series_geom)).otherwise(
        F.coalesce(kernel_geom, "geom")
    )
    return records.withColumns(
        {"crs_kind": F.col("crs.kind"), "geom": geom_degrees}
    ).drop("crs")
