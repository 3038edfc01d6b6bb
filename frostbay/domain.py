"""Cold room domain constants and design parameters, shared by all jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass

# A room is identified by its plant and fruit type.
ROOM_KEY_COLUMNS = ("plant_id", "fruit_type")

# Data loggers record one reading every ten seconds.
READING_INTERVAL_SECONDS = 10
READINGS_PER_MINUTE = 60 // READING_INTERVAL_SECONDS
READINGS_PER_HOUR = 3600 // READING_INTERVAL_SECONDS

# Inventory ledger event types and batch quality grades.
ARRIVAL = "arrival"
DISPATCH = "dispatch"
DISPATCH_EOD = "dispatch_eod"
EVENT_TYPES = (ARRIVAL, DISPATCH, DISPATCH_EOD)
GRADES = ("A", "B", "C")

# Mass treated as zero when posting to the ledger, and the tolerance for ledger audits.
NEGLIGIBLE_KG = 1e-9
AUDIT_TOLERANCE_KG = 0.001

# Physically valid (min, max) range of each sensor; None means unbounded.
SENSOR_LIMITS = {
    "rh_room": (0.0, 1.0),
    "co2_ppm": (0.0, None),
    "o2_pct": (0.0, None),
    "w_compressor_kw": (0.0, None),
    "rh_evap_out": (0.0, 1.0),
    "m_dot_evap_air_kg_s": (0.1, None),
}

# Noise per probe in degrees Celsius (one standard deviation), as (cooling on, cooling off).
PROBE_NOISE_C = {
    "t_room": (0.08, 0.15),
    "t_pulp": (0.04, 0.04),
    "t_evap_in_air": (0.08, 0.15),
    "t_evap_out_air": (0.10, 0.18),
}

# Half-widths of the control bands. The overtemperature threshold is twice the thermostat band.
THERMOSTAT_BAND_C = 0.5
HUMIDITY_BAND = 0.02
OVERTEMP_THRESHOLD_C = 2 * THERMOSTAT_BAND_C

# Readings further apart than this belong to separate time series segments.
MAX_GAP_SECONDS = 60


@dataclass(frozen=True)
class Door:
    """A doorway. `flow_share` is the fraction of the ideal air exchange that passes its curtain."""

    width_m: float
    height_m: float
    flow_share: float
    wind_factor: float

    @property
    def area_m2(self) -> float:
        return self.width_m * self.height_m


@dataclass(frozen=True)
class RoomDesign:
    """Construction and equipment parameters of a room. The defaults describe the standard room."""

    length_m: float = 20.0
    width_m: float = 15.0
    height_m: float = 6.0
    capacity_kg: float = 100_000.0
    # Bulk density of palletised fruit in kg/m^3, and the minimum volume fraction left as free air.
    load_density: float = 250.0
    least_free_air_share: float = 0.05
    roof_absorptance: float = 0.6
    # Conductances in W/(m^2 K): insulated panels, floor slab, and interior air films.
    panel_u: float = 0.225
    floor_u: float = 0.75
    wall_film: float = 8.0
    ceiling_film: float = 6.0
    outer_door: Door = Door(width_m=3.5, height_m=4.0, flow_share=0.3, wind_factor=0.15)
    hall_door: Door = Door(width_m=3.0, height_m=3.5, flow_share=0.2, wind_factor=0.0)
    # Airflow multiplier applied while both doors are open.
    cross_flow_factor: float = 1.15
    air_changes_per_day: float = 2.0
    # Steady state of the adjacent packing hall: hall_base_c + hall_slope * outdoor temperature.
    hall_base_c: float = 10.0
    hall_slope: float = 0.2
    hall_humidity: float = 0.65
    # Cooler, fans and humidifier.
    rated_cooling_w: float = 22_000.0
    carnot_efficiency: float = 0.55
    coil_bypass_factor: float = 0.2
    fan_share: float = 0.02
    humidifier_kg_s: float = 0.0008
    humidifier_evaporated_share: float = 0.95
    # Stored fruit loses 7/8 of its excess temperature per day.
    fruit_cooling_rate_per_s: float = math.log(8) / 86_400
    # Fraction of the slab and panel heat capacity that tracks the air temperature within an hour.
    active_structure_share: float = 0.05

    @property
    def floor_m2(self) -> float:
        return self.length_m * self.width_m

    @property
    def hall_wall_m2(self) -> float:
        return self.width_m * self.height_m

    @property
    def outer_walls_m2(self) -> float:
        return (2 * self.length_m + self.width_m) * self.height_m

    @property
    def volume_m3(self) -> float:
        return self.floor_m2 * self.height_m


STANDARD_ROOM = RoomDesign()
