SELECT * FROM weathered
