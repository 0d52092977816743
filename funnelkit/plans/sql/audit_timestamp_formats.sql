SELECT c.ts_format, CAST(count(x.fmt) AS BIGINT) AS n_rows
FROM (VALUES ('canonical'), ('iso'), ('upper'), ('lower'), ('unparsed')) c(ts_format)
LEFT JOIN classified x ON x.fmt = c.ts_format
GROUP BY c.ts_format
