-- uses: dictionary_versions
SELECT dictionary, code, name, range_km, capacity, city, longitude, latitude, timezone, changed_at
FROM dictionary_versions
QUALIFY version_rank = max(version_rank) OVER (PARTITION BY dictionary, code)
