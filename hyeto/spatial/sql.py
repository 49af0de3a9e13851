"""DuckDB reference queries for the spatial jobs, using brute-force pairwise comparison."""

from hyeto.operators.sql import HOURLY_READINGS, SILVER, VALID_POSITION, distance_km

_GEOLOCATED_HOURLY_READINGS = (
    f"(SELECT * FROM {HOURLY_READINGS} WHERE {VALID_POSITION})"
)

_DISTANCE_KM = distance_km(
    "own.latitude", "own.longitude", "other.latitude", "other.longitude"
)

_NEIGHBOUR_JOIN_CONDITION = f"""own.hour_start = other.hour_start AND own.place_id <> other.place_id
    AND {_DISTANCE_KM} <= 30"""

NEAREST_REPORTING = f"""
WITH reporting AS (
    SELECT * FROM {SILVER} WHERE {VALID_POSITION}
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY place_id)),
pairs AS (
    SELECT id AS catalog_id, place_id,
        {distance_km("lat", "lon", "latitude", "longitude")} AS distance_km
    FROM places, reporting WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT catalog_id,
    (row_number() OVER (PARTITION BY catalog_id ORDER BY distance_km, place_id))::INTEGER AS rank,
    place_id, distance_km
FROM pairs QUALIFY rank <= 3"""

RAIN_NEARBY = f"""
WITH hours AS {_GEOLOCATED_HOURLY_READINGS}
SELECT own.place_id, own.hour_start, count(other.place_id) AS neighbours,
    count(*) FILTER (other.rain_1h > 0) AS wet_neighbours,
    max(other.rain_1h) FILTER (other.rain_1h > 0) AS max_neighbour_rain,
    min({_DISTANCE_KM}) FILTER (other.rain_1h > 0) AS nearest_rain_km
FROM hours own LEFT JOIN hours other ON {_NEIGHBOUR_JOIN_CONDITION}
GROUP BY own.place_id, own.hour_start"""

SPATIAL_TEMPERATURE_OUTLIERS = f"""
WITH temps AS (SELECT * FROM {_GEOLOCATED_HOURLY_READINGS} WHERE temp IS NOT NULL)
SELECT own.place_id, own.hour_start, own.temp, count(*) AS neighbours,
    median(other.temp) AS neighbour_temp
FROM temps own JOIN temps other ON {_NEIGHBOUR_JOIN_CONDITION}
GROUP BY own.place_id, own.hour_start, own.temp
HAVING neighbours >= 3 AND round(abs(own.temp - neighbour_temp), 3) > 10"""

RAIN_MAP = f"""
WITH sites AS (SELECT DISTINCT latitude, longitude FROM {_GEOLOCATED_HOURLY_READINGS}),
rows AS (
    SELECT * FROM sites, range(-360, 361) grid (lat_index) WHERE abs(lat_index / 4 - latitude) < 1),
nodes AS (
    SELECT *, {distance_km("latitude", "longitude", "lat_index / 4", "lon_index / 4")} AS distance,
        1 / pow(greatest(distance, 1), 2) AS weight
    FROM rows, range(-720, 720) grid (lon_index) WHERE distance <= 30)
SELECT hour_start, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
    count(*) AS sources, sum(weight * greatest(rain_1h, 0)) / sum(weight) AS rain
FROM {_GEOLOCATED_HOURLY_READINGS} JOIN nodes USING (latitude, longitude) GROUP BY 1, 2, 3"""
