SELECT date, city, temperature_c, condition FROM (
    SELECT *, count(*) OVER (PARTITION BY date) AS k FROM (SELECT DISTINCT * FROM daily_weather))
WHERE k = 1 AND date IS NOT NULL AND city IS NOT NULL AND temperature_c IS NOT NULL AND condition IS NOT NULL
    AND length(city) <= 64 AND length(condition) <= 32
