"""Study constants: travel modes, providers, census measures and thresholds."""

TRAVEL_MODES = ("walk", "drive", "transit")
CAR_FREE_MODES = ("walk", "transit")

# The routing provider whose polygons the analysis uses for each mode.
PREFERRED_PROVIDER = {"walk": "otp", "drive": "mapbox", "transit": "otp"}
# Providers used only for evaluation. They cover a single duration, which their file names omit.
TRIAL_PROVIDERS = ("bing", "traveltime")
TRIAL_MINUTES = 30

STUDY_MINUTES = 30
MAX_MINUTES = 120
MINUTES_STEP = 15
# Sentinel duration for rows with no time limit: totals, and people with no reachable campus.
UNLIMITED_MINUTES = 99999

# In square degrees. A larger parcel is assumed to be farmland with a house on it, unless it is multifamily.
MAX_PARCEL_AREA = 0.00003

EARTH_RADIUS_METERS = 6_371_008.8

# Column names of the census measures.
GROUPS = ("latinx", "white", "black", "all")
WORKING_AGE = tuple(f"demog_pop_18_to_64_{group}" for group in GROUPS)
WORKING_AGE_TOTAL = "demog_pop_18_to_64_all"
POVERTY_TOTAL = "poverty_pop_all"
POVERTY_BANDS = tuple(
    f"povertylevel_{band}percent"
    for band in (50, 125, 150, 185, 200, 300, 400, 500, "over500")
)
ADULT_TOTAL = "attainm_pop_25_to_over_all"
DEGREE_HOLDERS = tuple(f"attainm_bach_to_higher_{group}" for group in GROUPS)


def get_durations(max_minutes: int) -> tuple[int, ...]:
    """Return the travel times to load for a given maximum, e.g. 60, 45, 30 and 15 for a maximum of 60."""
    if max_minutes < 1:
        raise ValueError(f"The maximum duration must be positive, not {max_minutes}.")
    return tuple(range(max_minutes, 0, -MINUTES_STEP))
