"""Domain constants: sensor parameter specifications, bands, scene classes.

Sensor types and spectral indices are data, not classes: adding a sensor type
means adding a specification, which the decoders turn into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ParameterSpec:
    """Plausible range (inclusive), unit and optional regulatory limit of one parameter."""

    parameter: str
    min: float
    max: float
    unit: str
    limit: float | None = None


def _specs(rows) -> tuple[ParameterSpec, ...]:
    return tuple(ParameterSpec(*row) for row in rows)


# Water-quality probe parameters: (name, min, max, unit, urban waste-water discharge limit).
WATER_QUALITY = _specs([
    ("bod", 0.0, 500.0, "mg/L", 25.0),
    ("cod", 0.0, 2000.0, "mg/L", 125.0),
    ("tss", 0.0, 1000.0, "mg/L", 35.0),
    ("nh4_n", 0.0, 100.0, "mg/L", None),
    ("no3_n", 0.0, 100.0, "mg/L", None),
    ("po4_p", 0.0, 50.0, "mg/L", None),
    ("ph", 0.0, 14.0, "-", None),
    ("dissolved_oxygen", 0.0, 20.0, "mg/L", None),
    ("conductivity", 0.0, 10000.0, "μS/cm", None),
    ("turbidity", 0.0, 4000.0, "NTU", None),
    ("temperature", -5.0, 50.0, "°C", None),
])

# Soil probe parameters: (name, min, max, unit).
SOIL = _specs([
    ("vwc", 0.0, 100.0, "%"),
    ("temperature", -20.0, 60.0, "°C"),
    ("conductivity", 0.0, 5000.0, "μS/cm"),
])

# Microclimate station parameters: (name, min, max, unit).
MICROCLIMATE = _specs([
    ("temperature", -40.0, 60.0, "°C"),
    ("humidity", 0.0, 100.0, "%"),
    ("pressure", 800.0, 1100.0, "hPa"),
    ("wind_speed", 0.0, 75.0, "m/s"),
    ("wind_direction", 0.0, 360.0, "°"),
    ("precipitation", 0.0, 500.0, "mm/h"),
    ("solar_radiation", 0.0, 1500.0, "W/m²"),
])

# Water-level logger parameters: (name, min, max, unit).  Flow is derived from
# the stage with the site's weir rating curve.
WATER_LEVEL = _specs([
    ("stage_m", 0.0, 10.0, "m"),
    ("temperature", -5.0, 50.0, "°C"),
])
FLOW_UNIT = "m3/s"

# Full weather station: the microclimate suite plus gust, dew point and UV index.
WEATHER_STATION = MICROCLIMATE + _specs([
    ("gust_speed", 0.0, 100.0, "m/s"),
    ("dew_point", -60.0, 40.0, "°C"),
    ("uv_index", 0.0, 20.0, "-"),
])

SENSOR_SPECS: dict[str, tuple[ParameterSpec, ...]] = {
    "water_quality": WATER_QUALITY,
    "soil": SOIL,
    "microclimate": MICROCLIMATE,
    "water_level": WATER_LEVEL,
    "weather_station": WEATHER_STATION,
}

# The decoders a message router registers by default.
DEFAULT_DECODERS = ("water_quality", "soil", "microclimate")

# Default broker subscriptions.
DEFAULT_SUBSCRIPTIONS = ("nbs/+/water_quality/#", "nbs/+/soil/#", "nbs/+/microclimate/#")

# Sentinel-2 band groups by native resolution.
BANDS_10M = ("B02", "B03", "B04", "B08")
BANDS_20M = ("B05", "B06", "B07", "B8A", "B11", "B12")
BANDS_60M = ("B01", "B09", "B10")
SCENE_CLASS_BAND = "SCL"
# Bands a complete scene download holds, in report order.
EXPECTED_BANDS = BANDS_10M + BANDS_20M + (SCENE_CLASS_BAND,)

# Scene classification classes blanked by the cloud mask:
# 3 cloud shadow, 8 cloud medium probability, 9 cloud high probability,
# 10 thin cirrus, 11 snow or ice.
MASKED_CLASSES = (3, 8, 9, 10, 11)

# Additive constant guarding spectral index denominators.
INDEX_EPS = 1e-10

SENTINEL2 = "SENTINEL-2"
SENTINEL1 = "SENTINEL-1"
DEFAULT_COLLECTIONS = (SENTINEL2, SENTINEL1)

# Fixed Dublin Core entries attached to every Sentinel scene record.
SCENE_DUBLIN_CORE = {
    "creator": "European Space Agency (ESA)",
    "publisher": "Copernicus Data Space Ecosystem",
    "rights": "Copernicus Sentinel data, free and open access",
    "format": "GeoTIFF",
    "type": "Dataset",
}

RECORD_CRS = "EPSG:4326"
DEFAULT_TARGET_CRS = "EPSG:3035"
LORAWAN_PROTOCOL = "LoRaWAN EU868"
DEFAULT_APPLICATION_ID = "nbs-monitoring"
