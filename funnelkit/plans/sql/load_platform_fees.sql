SELECT platform, commission_rate, avg_delivery_fee FROM (
    SELECT *, count(*) OVER (PARTITION BY platform) AS k FROM (SELECT DISTINCT * FROM platform_fees))
WHERE k = 1 AND platform IS NOT NULL AND commission_rate IS NOT NULL AND avg_delivery_fee IS NOT NULL
    AND length(platform) <= 32
