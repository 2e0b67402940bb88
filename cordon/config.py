"""Study configuration: zone sets, dates and display labels.

Every operator takes these as parameters; the values here are the defaults of the
toll study (a cordon in lower Manhattan that starts charging on 2025-01-05).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Pickup/dropoff zones inside the tolled area.
TREATED_ZONES: tuple[int, ...] = (
    4, 12, 13, 45, 48, 50, 68, 79, 87, 88, 90, 100, 107, 113, 114, 125, 137, 144, 148,
    158, 161, 162, 163, 164, 170, 186, 209, 211, 224, 229, 230, 231, 232, 233, 234, 246,
    249, 261,
)
# Zones along the cordon line (60th Street); trips touching them are their own group.
BOUNDARY_ZONES: tuple[int, ...] = (43, 140, 141, 142, 143, 237)
# Harbor islands excluded from the uptown control.
ISLAND_ZONES: tuple[int, ...] = (103, 104, 105)
# Airport zones.
AIRPORT_ZONES: tuple[int, ...] = (1, 132, 138)
# Zone ids at or above this are "unknown" codes and invalid for trips.
FIRST_UNKNOWN_ZONE = 264

POLICY_DATE = dt.date(2025, 1, 5)
FORECAST_TRAIN_END = dt.date(2025, 1, 1)
PLACEBO_TRAIN_END = dt.date(2024, 7, 1)
PLACEBO_TEST_END = dt.date(2024, 12, 31)

# Company names by exact licence code; anything else is "Other".
COMPANY_BY_LICENSE = {"HV0003": "Uber", "HV0005": "Lyft"}

TRIP_GROUPS = ("inside", "entering", "exiting", "outside", "boundary")
TREATED_GROUPS = ("inside", "entering", "exiting")
# Display names of the trip groups on the dashboard.
GROUP_DISPLAY = {
    "inside": "Inside the zone",
    "entering": "Entering the zone",
    "exiting": "Exiting the zone",
    "outside": "Outside the zone",
    "boundary": "Boundary (60th St)",
}
# Numeric group codes of the forecast features.
GROUP_CODES = {"inside": 0, "entering": 1, "exiting": 2}

# Names of the four zone clusters, by cluster label.
CLUSTER_NAMES = {
    0: "Growing outer boroughs",
    1: "Toll zone",
    2: "Steady inner boroughs",
    3: "Fast-growing periphery",
}
UNCLUSTERED_NAME = "Too few trips"

# Area codes used as a numeric demand feature; anything else is 8.
AREA_CODES = {
    "Toll zone": 0,
    "Boundary": 1,
    "Manhattan": 2,
    "Brooklyn": 3,
    "Queens": 4,
    "Bronx": 5,
    "Staten Island": 6,
    "EWR": 7,
}
OTHER_AREA_CODE = 8

# Time-of-day blocks: (first hour, label), in order.
TIME_BLOCKS = (
    (0, "1 Night (12-6am)"),
    (6, "2 Morning (6-10am)"),
    (10, "3 Midday (10am-4pm)"),
    (16, "4 Evening (4-8pm)"),
    (20, "5 Late (8pm-12am)"),
)
# Short labels of the same blocks used in the opportunity report.
TIME_BLOCK_SHORT = {
    "1 Night (12-6am)": "1 Night (0-5)",
    "2 Morning (6-10am)": "2 Morning (6-9)",
    "3 Midday (10am-4pm)": "3 Midday (10-15)",
    "4 Evening (4-8pm)": "4 Evening (16-19)",
    "5 Late (8pm-12am)": "5 Late (20-23)",
}

# Riders lost per extra minute of wait, by scenario; and the factor that
# annualises an eleven-month window.
LOSS_RATES = {"low": 0.02, "mid": 0.05, "high": 0.08}
ANNUALISE = 12 / 11


@dataclass(frozen=True)
class ZoneSets:
    """The zone lists that define trip groups, controls and zone flags."""

    treated: tuple[int, ...] = TREATED_ZONES
    boundary: tuple[int, ...] = BOUNDARY_ZONES
    islands: tuple[int, ...] = ISLAND_ZONES
    airports: tuple[int, ...] = AIRPORT_ZONES


DEFAULT_ZONES = ZoneSets()


@dataclass(frozen=True)
class TripLimits:
    """Validity limits of a trip: open intervals on distance, duration and speed."""

    max_miles: float = 100.0
    max_seconds: int = 14400
    max_mph: float = 80.0
    first_unknown_zone: int = FIRST_UNKNOWN_ZONE


DEFAULT_LIMITS = TripLimits()


@dataclass(frozen=True)
class Window:
    """A named, inclusive date window."""

    name: str
    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class BeforeAfter:
    """A pair of inclusive date windows compared against each other."""

    before: Window = field(default_factory=lambda: Window("before", dt.date(2024, 2, 1), dt.date(2024, 7, 31)))
    after: Window = field(default_factory=lambda: Window("after", dt.date(2025, 2, 1), dt.date(2025, 7, 31)))


YOY_WINDOWS = BeforeAfter()
ZONE_WINDOWS = BeforeAfter(
    Window("before", dt.date(2024, 2, 1), dt.date(2024, 12, 31)),
    Window("after", dt.date(2025, 2, 1), dt.date(2025, 12, 31)),
)
