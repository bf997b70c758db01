WITH RECURSIVE sightings AS (
    SELECT zip, clean_name AS city_name, count(*) AS points
    FROM padded_sightings
    JOIN cleaned_names ON raw_name = geolocation_city
    WHERE clean_name <> ''
    GROUP BY ALL
), names AS (
    SELECT city_name, sum(points)::BIGINT AS point_count FROM sightings GROUP BY city_name
), rivals AS (
    SELECT zip, city_name FROM sightings QUALIFY 5 * points >= sum(points) OVER (PARTITION BY zip)
), reach(city_name, other) AS (
    SELECT city_name, city_name FROM names
    UNION
    SELECT r.city_name, b.city_name FROM reach r JOIN rivals a ON a.city_name = r.other JOIN rivals b USING (zip)
)
SELECT n.city_name, n.point_count, first(other ORDER BY o.point_count DESC, other) AS group_name, count(*) AS group_size
FROM names n
JOIN reach USING (city_name)
JOIN names o ON o.city_name = other
GROUP BY ALL
