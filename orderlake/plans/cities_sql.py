"""Reference SQL (DuckDB dialect) for the standard spelling of each city."""

from __future__ import annotations

#: Every spelling, its rows and the standard form of its city.
CITY_SPELLINGS_SQL = r"""
WITH s AS (
       SELECT city, CAST(count(*) AS BIGINT) AS row_count, nfc_normalize(trim(regexp_replace(lower(city), '\s+', ' ', 'g'))) AS tidy
       FROM (SELECT customer_city AS city FROM shoppers UNION ALL SELECT seller_city FROM merchants UNION ALL SELECT geolocation_city FROM zip_geo)
       WHERE city IS NOT NULL GROUP BY city
     ),
     f AS (SELECT strip_accents(tidy) AS plain, tidy, sum(row_count) AS n FROM s GROUP BY ALL),
     b AS (SELECT plain, arg_max(tidy, (n, tidy)) AS standard_city FROM f GROUP BY plain)
SELECT city, row_count, standard_city FROM s JOIN b ON b.plain = strip_accents(s.tidy)
"""
