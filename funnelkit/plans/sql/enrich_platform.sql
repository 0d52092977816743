SELECT f.*, p.commission_rate, p.avg_delivery_fee
FROM facts f LEFT JOIN platform_fees p ON f.platform = p.platform
