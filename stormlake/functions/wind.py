"""Wind scales, storm status codes and missing-value sentinels."""

# Minimum sustained wind speed in knots for each Saffir-Simpson hurricane category.
CATEGORY_MIN_KNOTS = {"Cat_1": 64, "Cat_2": 83, "Cat_3": 96, "Cat_4": 113, "Cat_5": 137}
NON_HURRICANE_CATEGORY = "Non_Hurricane"

GALE_KNOTS = 34
HURRICANE_KNOTS = CATEGORY_MIN_KNOTS["Cat_1"]
MAJOR_HURRICANE_KNOTS = CATEGORY_MIN_KNOTS["Cat_3"]

# Storm status codes documented in the best-track format.
STATUS_CODES = ("HU", "TS", "TD", "EX", "SD", "SS", "LO", "WV", "DB")

# Archives encode missing measurements as this value or lower (-99, -999).
MISSING_VALUE_SENTINEL = -99


def known(measurement: str) -> str:
    """Replace missing-value sentinels in a wind or pressure measurement with null."""
    return f"if({measurement} > {MISSING_VALUE_SENTINEL}, {measurement}, NULL)"


def wind_category(knots: str) -> str:
    """Return the Saffir-Simpson category of a wind speed, regardless of storm status; null for null input."""
    when_clauses = " ".join(
        f"WHEN {knots} >= {min_knots} THEN '{category}'"
        for category, min_knots in reversed(CATEGORY_MIN_KNOTS.items())
    )
    return f"CASE {when_clauses} WHEN {knots} IS NOT NULL THEN '{NON_HURRICANE_CATEGORY}' END"
