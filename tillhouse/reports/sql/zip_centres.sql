SELECT zip, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng
FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
WHERE lat BETWEEN -34 AND 5 AND lng BETWEEN -74 AND -35
GROUP BY zip
