WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country, store, product ORDER BY sale_date)::INT AS seq_no,
        if(num_sold IS NULL, NULL, seq_no) AS known
    FROM sticker_days WHERE src = 'train'
), around AS (
    SELECT *, last_value(num_sold IGNORE NULLS) OVER up AS v0, last_value(known IGNORE NULLS) OVER up AS p0,
        last_value(num_sold IGNORE NULLS) OVER down AS v1, last_value(known IGNORE NULLS) OVER down AS p1
    FROM numbered
    WINDOW up AS (PARTITION BY country, store, product ORDER BY seq_no),
        down AS (PARTITION BY country, store, product ORDER BY seq_no DESC)
)
SELECT id, seq_no, coalesce(num_sold, v0 + (v1 - v0) * (seq_no - p0) / (p1 - p0), v0) AS filled FROM around
