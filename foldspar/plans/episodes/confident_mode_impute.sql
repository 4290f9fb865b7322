WITH cells AS (
    SELECT id, length_minutes, basis, k
    FROM episodes UNPIVOT (k FOR basis IN (host_popularity AS host, guest_popularity AS guest))
    WHERE src IN ('train', 'test')
), confident AS (
    SELECT basis, k, first(length_minutes ORDER BY n DESC, length_minutes) AS filled,
        sum(n)::BIGINT AS donors, max(n) / sum(n) AS mode_share
    FROM (SELECT basis, k, length_minutes, count(*) AS n FROM cells WHERE length_minutes IS NOT NULL GROUP BY ALL)
    GROUP BY basis, k HAVING 10 * max(n) >= 3 * sum(n) AND sum(n) >= if(basis = 'host', 100, 50)
), offers AS (
    SELECT * FROM cells JOIN confident USING (basis, k)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY basis <> 'host') = 1
)
SELECT id, filled, coalesce(basis, 'none') AS basis, donors, mode_share
FROM episodes e LEFT JOIN offers USING (id) WHERE src IN ('train', 'test') AND e.length_minutes IS NULL
