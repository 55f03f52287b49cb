-- Expression: kilometres from latitude, longitude to lat, lon.
CASE WHEN isfinite(latitude + longitude + lat + lon) THEN 2 * 6371 * asin(sqrt(least(1, abs(
    pow(sin(radians(lat - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)
)))) END
