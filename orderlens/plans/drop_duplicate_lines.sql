SELECT * FROM dedup
