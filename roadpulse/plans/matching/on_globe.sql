-- Expression: latitude and longitude are in range. Parquet statistics ignore NaN, so DuckDB may skip a bare range test.
isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
