SELECT id,
    least(greatest(x - 112, 0), 2000) AS box_left, least(greatest(x + 112, 0), 2000) AS box_right,
    least(greatest(y - 112, 0), 2000) AS box_top, least(greatest(y + 112, 0), 2000) AS box_bottom,
    greatest(112 - x, 0) AS pad_left, greatest(x + 112 - 2000, 0) AS pad_right,
    greatest(112 - y, 0) AS pad_top, greatest(y + 112 - 2000, 0) AS pad_bottom,
    2 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0) - 1 AS x_scaled,
    2 * (y - min(y) OVER w) / nullif(max(y) OVER w - min(y) OVER w, 0) - 1 AS y_scaled
FROM tissue_spots WINDOW w AS (PARTITION BY slide_id)
