"""Map projections as Spark column expressions: geographic, UTM (WGS 84) and ETRS89-LAEA (EPSG:3035).

Transverse Mercator uses the Krüger series to third order in the third
flattening (accurate to well under a millimetre within a UTM zone); the
Lambert azimuthal equal-area projection uses the ellipsoidal formulas with
the authalic-latitude series for the inverse.  Formulas follow Snyder,
*Map Projections: A Working Manual* (1987), and the EPSG guidance note on
coordinate conversions.  Angles inside are radians; the public functions
take and return degrees.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 and GRS 80 ellipsoids: semi-major axis (m) and inverse flattening.
WGS84_A, WGS84_INV_F = 6378137.0, 298.257223563
GRS80_A, GRS80_INV_F = 6378137.0, 298.257222101

# UTM: scale on the central meridian, false easting, false northing of the southern zones.
UTM_K0, UTM_FALSE_EASTING, UTM_FALSE_NORTHING_SOUTH = 0.9996, 500000.0, 10000000.0

# EPSG:3035 (ETRS89-extended / LAEA Europe): origin 52°N 10°E, false easting and northing.
LAEA_LAT0, LAEA_LON0, LAEA_FALSE_EASTING, LAEA_FALSE_NORTHING = 52.0, 10.0, 4321000.0, 3210000.0


def _tm_constants(a: float, inv_f: float) -> dict:
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    return {
        "A": a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0),
        "alpha": (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16, 13 * n ** 2 / 48 - 3 * n ** 3 / 5, 61 * n ** 3 / 240),
        "beta": (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96, n ** 2 / 48 + n ** 3 / 15, 17 * n ** 3 / 480),
        "delta": (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3, 7 * n ** 2 / 3 - 8 * n ** 3 / 5, 56 * n ** 3 / 15),
        "c": 2.0 * math.sqrt(n) / (1.0 + n),
    }


_TM = _tm_constants(WGS84_A, WGS84_INV_F)


def _utm_zone(crs: str) -> tuple[int, bool] | None:
    match = re.fullmatch(r"EPSG:32([67])(\d\d)", crs)
    if not match:
        return None
    zone = int(match.group(2))
    if not 1 <= zone <= 60:
        return None
    return zone, match.group(1) == "7"


def utm_forward(lat: Column, lon: Column, zone: int, south: bool) -> tuple[Column, Column]:
    """(easting, northing) in metres of geographic degrees in a UTM zone."""
    phi = F.radians(lat)
    dlam = F.radians(lon - F.lit(zone * 6.0 - 183.0))
    c = _TM["c"]
    t = F.sinh(F.atanh(F.sin(phi)) - F.lit(c) * F.atanh(F.lit(c) * F.sin(phi)))
    xi = F.atan(t / F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    e_sum, n_sum = eta, xi
    for j, alpha in enumerate(_TM["alpha"], start=1):
        e_sum = e_sum + F.lit(alpha) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        n_sum = n_sum + F.lit(alpha) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_K0 * _TM["A"]
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(k) * e_sum
    northing = F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0) + F.lit(k) * n_sum
    return easting, northing


def utm_inverse(easting: Column, northing: Column, zone: int, south: bool) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of UTM coordinates."""
    k = UTM_K0 * _TM["A"]
    xi = (northing - F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0)) / F.lit(k)
    eta = (easting - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    xi1, eta1 = xi, eta
    for j, beta in enumerate(_TM["beta"], start=1):
        xi1 = xi1 - F.lit(beta) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta1 = eta1 - F.lit(beta) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi1) / F.cosh(eta1))
    phi = chi
    for j, delta in enumerate(_TM["delta"], start=1):
        phi = phi + F.lit(delta) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(zone * 6.0 - 183.0) + F.degrees(F.atan2(F.sinh(eta1), F.cos(xi1)))
    return F.degrees(phi), lon


def _laea_constants() -> dict:
    a = GRS80_A
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi: float) -> float:
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    qp = q(math.pi / 2)
    phi0 = math.radians(LAEA_LAT0)
    beta0 = math.asin(q(phi0) / qp)
    rq = a * math.sqrt(qp / 2)
    d = a * (math.cos(phi0) / math.sqrt(1 - e2 * math.sin(phi0) ** 2)) / (rq * math.cos(beta0))
    return {"e": e, "e2": e2, "qp": qp, "beta0": beta0, "rq": rq, "d": d}


_LAEA = _laea_constants()


def laea_forward(lat: Column, lon: Column) -> tuple[Column, Column]:
    """(easting, northing) in EPSG:3035 of geographic degrees."""
    c = _LAEA
    e, e2 = c["e"], c["e2"]
    s = F.sin(F.radians(lat))
    q = F.lit(1 - e2) * (s / (F.lit(1.0) - F.lit(e2) * s * s)
                         - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)))
    beta = F.asin(F.least(F.greatest(q / F.lit(c["qp"]), F.lit(-1.0)), F.lit(1.0)))
    dlam = F.radians(lon - F.lit(LAEA_LON0))
    sb0, cb0 = math.sin(c["beta0"]), math.cos(c["beta0"])
    b = F.lit(c["rq"]) * F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(sb0) * F.sin(beta)
                                              + F.lit(cb0) * F.cos(beta) * F.cos(dlam)))
    easting = F.lit(LAEA_FALSE_EASTING) + b * F.lit(c["d"]) * F.cos(beta) * F.sin(dlam)
    northing = F.lit(LAEA_FALSE_NORTHING) + (b / F.lit(c["d"])) * (
        F.lit(cb0) * F.sin(beta) - F.lit(sb0) * F.cos(beta) * F.cos(dlam))
    return easting, northing


def laea_inverse(easting: Column, northing: Column) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of EPSG:3035 coordinates."""
    c = _LAEA
    e2 = c["e2"]
    d, rq = c["d"], c["rq"]
    sb0, cb0 = math.sin(c["beta0"]), math.cos(c["beta0"])
    x = easting - F.lit(LAEA_FALSE_EASTING)
    y = northing - F.lit(LAEA_FALSE_NORTHING)
    rho = F.sqrt((x / F.lit(d)) * (x / F.lit(d)) + F.lit(d * d) * y * y)
    cc = F.lit(2.0) * F.asin(rho / F.lit(2.0 * rq))
    beta1 = F.when(rho == 0, F.lit(c["beta0"])).otherwise(
        F.asin(F.cos(cc) * F.lit(sb0) + F.lit(d) * y * F.sin(cc) * F.lit(cb0) / rho))
    lam = F.atan2(x * F.sin(cc), F.lit(d) * rho * F.lit(cb0) * F.cos(cc) - F.lit(d * d) * y * F.lit(sb0) * F.sin(cc))
    phi = (beta1
           + F.lit(e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040) * F.sin(F.lit(2.0) * beta1)
           + F.lit(23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780) * F.sin(F.lit(4.0) * beta1)
           + F.lit(761 * e2 ** 3 / 45360) * F.sin(F.lit(6.0) * beta1))
    return F.degrees(phi), F.lit(LAEA_LON0) + F.degrees(lam)


def supported(crs: str | None) -> bool:
    """True for EPSG:4326, WGS 84 UTM zones (EPSG:326zz and 327zz) and EPSG:3035."""
    return crs in ("EPSG:4326", "EPSG:3035") or (crs is not None and _utm_zone(crs) is not None)


def to_geographic(crs: str, x: Column, y: Column) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of coordinates in ``crs``."""
    if crs == "EPSG:4326":
        return y, x
    if crs == "EPSG:3035":
        return laea_inverse(x, y)
    zone = _utm_zone(crs)
    if zone is None:
        raise ValueError(f"unsupported coordinate reference system {crs!r}")
    return utm_inverse(x, y, *zone)


def from_geographic(crs: str, lat: Column, lon: Column) -> tuple[Column, Column]:
    """(x, y) in ``crs`` of geographic degrees."""
    if crs == "EPSG:4326":
        return lon, lat
    if crs == "EPSG:3035":
        return laea_forward(lat, lon)
    zone = _utm_zone(crs)
    if zone is None:
        raise ValueError(f"unsupported coordinate reference system {crs!r}")
    return utm_forward(lat, lon, *zone)


def transform(source: str, target: str, x: Column, y: Column) -> tuple[Column, Column]:
    """(x, y) in ``target`` of coordinates in ``source``."""
    if source == target:
        return x, y
    lat, lon = to_geographic(source, x, y)
    return from_geographic(target, lat, lon)


# Staged forms: the same formulas applied to a DataFrame as successive projections.  Each
# intermediate becomes a column, so later steps refer to it by name instead of repeating its
# expression; without this, nesting the inverse and forward projections multiplies the size of
# the expression tree with every reuse of a coordinate.

Steps = list[dict[str, Column]]


def _utm_forward_steps(lat: str, lon: str, x_out: str, y_out: str, zone: int, south: bool, p: str) -> Steps:
    c = _TM["c"]
    k = UTM_K0 * _TM["A"]
    xi, eta = F.col(f"{p}xi"), F.col(f"{p}eta")
    e_sum, n_sum = eta, xi
    for j, alpha in enumerate(_TM["alpha"], start=1):
        e_sum = e_sum + F.lit(alpha) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        n_sum = n_sum + F.lit(alpha) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    return [
        {f"{p}sphi": F.sin(F.radians(F.col(lat))), f"{p}dlam": F.radians(F.col(lon) - F.lit(zone * 6.0 - 183.0))},
        {f"{p}t": F.sinh(F.atanh(F.col(f"{p}sphi")) - F.lit(c) * F.atanh(F.lit(c) * F.col(f"{p}sphi")))},
        {f"{p}xi": F.atan(F.col(f"{p}t") / F.cos(F.col(f"{p}dlam"))),
         f"{p}eta": F.atanh(F.sin(F.col(f"{p}dlam")) / F.sqrt(F.lit(1.0) + F.col(f"{p}t") * F.col(f"{p}t")))},
        {x_out: F.lit(UTM_FALSE_EASTING) + F.lit(k) * e_sum,
         y_out: F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0) + F.lit(k) * n_sum},
    ]


def _utm_inverse_steps(x: str, y: str, lat_out: str, lon_out: str, zone: int, south: bool, p: str) -> Steps:
    k = UTM_K0 * _TM["A"]
    xi, eta = F.col(f"{p}xi"), F.col(f"{p}eta")
    xi1, eta1 = xi, eta
    for j, beta in enumerate(_TM["beta"], start=1):
        xi1 = xi1 - F.lit(beta) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta1 = eta1 - F.lit(beta) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.col(f"{p}chi")
    phi = chi
    for j, delta in enumerate(_TM["delta"], start=1):
        phi = phi + F.lit(delta) * F.sin(F.lit(2.0 * j) * chi)
    return [
        {f"{p}xi": (F.col(y) - F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0)) / F.lit(k),
         f"{p}eta": (F.col(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(k)},
        {f"{p}xi1": xi1, f"{p}eta1": eta1},
        {f"{p}chi": F.asin(F.sin(F.col(f"{p}xi1")) / F.cosh(F.col(f"{p}eta1")))},
        {lat_out: F.degrees(phi),
         lon_out: F.lit(zone * 6.0 - 183.0) + F.degrees(F.atan2(F.sinh(F.col(f"{p}eta1")), F.cos(F.col(f"{p}xi1"))))},
    ]


def _laea_forward_steps(lat: str, lon: str, x_out: str, y_out: str, p: str) -> Steps:
    c = _LAEA
    e, e2 = c["e"], c["e2"]
    sb0, cb0 = math.sin(c["beta0"]), math.cos(c["beta0"])
    s = F.col(f"{p}s")
    beta, dlam, b = F.col(f"{p}beta"), F.col(f"{p}dlam"), F.col(f"{p}b")
    return [
        {f"{p}s": F.sin(F.radians(F.col(lat))), f"{p}dlam": F.radians(F.col(lon) - F.lit(LAEA_LON0))},
        {f"{p}q": F.lit(1 - e2) * (s / (F.lit(1.0) - F.lit(e2) * s * s) - F.lit(1 / (2 * e)) * F.log(
            (F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s)))},
        {f"{p}beta": F.asin(F.least(F.greatest(F.col(f"{p}q") / F.lit(c["qp"]), F.lit(-1.0)), F.lit(1.0)))},
        {f"{p}b": F.lit(c["rq"]) * F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(sb0) * F.sin(beta)
                                                         + F.lit(cb0) * F.cos(beta) * F.cos(dlam)))},
        {x_out: F.lit(LAEA_FALSE_EASTING) + b * F.lit(c["d"]) * F.cos(beta) * F.sin(dlam),
         y_out: F.lit(LAEA_FALSE_NORTHING) + (b / F.lit(c["d"])) * (
             F.lit(cb0) * F.sin(beta) - F.lit(sb0) * F.cos(beta) * F.cos(dlam))},
    ]


def _laea_inverse_steps(x: str, y: str, lat_out: str, lon_out: str, p: str) -> Steps:
    c = _LAEA
    e2, d, rq = c["e2"], c["d"], c["rq"]
    sb0, cb0 = math.sin(c["beta0"]), math.cos(c["beta0"])
    dx, dy, rho, cc, beta1 = (F.col(f"{p}{n}") for n in ("dx", "dy", "rho", "cc", "beta1"))
    return [
        {f"{p}dx": F.col(x) - F.lit(LAEA_FALSE_EASTING), f"{p}dy": F.col(y) - F.lit(LAEA_FALSE_NORTHING)},
        {f"{p}rho": F.sqrt((dx / F.lit(d)) * (dx / F.lit(d)) + F.lit(d * d) * dy * dy)},
        {f"{p}cc": F.lit(2.0) * F.asin(rho / F.lit(2.0 * rq))},
        {f"{p}beta1": F.when(rho == 0, F.lit(c["beta0"])).otherwise(
            F.asin(F.cos(cc) * F.lit(sb0) + F.lit(d) * dy * F.sin(cc) * F.lit(cb0) / rho)),
         f"{p}lam": F.atan2(dx * F.sin(cc), F.lit(d) * rho * F.lit(cb0) * F.cos(cc)
                            - F.lit(d * d) * dy * F.lit(sb0) * F.sin(cc))},
        {lat_out: F.degrees(beta1
                            + F.lit(e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040) * F.sin(F.lit(2.0) * beta1)
                            + F.lit(23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780) * F.sin(F.lit(4.0) * beta1)
                            + F.lit(761 * e2 ** 3 / 45360) * F.sin(F.lit(6.0) * beta1)),
         lon_out: F.lit(LAEA_LON0) + F.degrees(F.col(f"{p}lam"))},
    ]


def _to_geographic_steps(crs: str, x: str, y: str, lat_out: str, lon_out: str, p: str) -> Steps:
    if crs == "EPSG:4326":
        return [{lat_out: F.col(y), lon_out: F.col(x)}]
    if crs == "EPSG:3035":
        return _laea_inverse_steps(x, y, lat_out, lon_out, p)
    zone = _utm_zone(crs)
    if zone is None:
        raise ValueError(f"unsupported coordinate reference system {crs!r}")
    return _utm_inverse_steps(x, y, lat_out, lon_out, *zone, p)


def _from_geographic_steps(crs: str, lat: str, lon: str, x_out: str, y_out: str, p: str) -> Steps:
    if crs == "EPSG:4326":
        return [{x_out: F.col(lon), y_out: F.col(lat)}]
    if crs == "EPSG:3035":
        return _laea_forward_steps(lat, lon, x_out, y_out, p)
    zone = _utm_zone(crs)
    if zone is None:
        raise ValueError(f"unsupported coordinate reference system {crs!r}")
    return _utm_forward_steps(lat, lon, x_out, y_out, *zone, p)


def with_transformed(df, source: str, target: str, x: str, y: str, x_out: str, y_out: str,
                     prefix: str = "_pj_"):
    """``df`` with ``(x_out, y_out)``: columns ``(x, y)`` in ``source`` converted to ``target``.

    The conversion runs as a series of projections (see above); helper
    columns starting with ``prefix`` are dropped at the end.
    """
    if source == target:
        return df.withColumns({x_out: F.col(x), y_out: F.col(y)})
    lat, lon = f"{prefix}lat", f"{prefix}lon"
    steps = (_to_geographic_steps(source, x, y, lat, lon, f"{prefix}a_")
             + _from_geographic_steps(target, lat, lon, x_out, y_out, f"{prefix}b_"))
    for step in steps:
        df = df.withColumns(step)
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
