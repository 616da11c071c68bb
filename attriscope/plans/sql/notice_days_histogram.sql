-- Leavers' served notice days in twenty equal-width bins.
vals AS (SELECT lead_time::DOUBLE AS v FROM scored WHERE status = 'Resigned' AND lead_time IS NOT NULL),
rng AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20.0::DOUBLE AS w FROM vals),
guessed AS (SELECT v, lo, w, (floor((v - lo) / w) + 1)::INTEGER AS g FROM vals, rng),
binned AS (
    SELECT least(greatest(CASE WHEN w = 0 THEN 1
                               WHEN v < lo + (g - 1) * w THEN g - 1
                               WHEN v >= lo + g * w THEN g + 1 ELSE g END, 1), 20) AS bin
    FROM guessed
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT b.bin::INTEGER AS bin, lo + (b.bin - 1) * w AS bin_start, lo + b.bin * w AS bin_end,
       coalesce(c.n, 0) AS count
FROM rng, range(1, 21) AS b(bin) LEFT JOIN counts c ON b.bin = c.bin
