WITH RECURSIVE points AS MATERIALIZED (
    SELECT ticker, trade_date, raw_close AS x, hfq_close AS y, detected,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS place
    FROM ${return_divergence}
    WHERE raw_close > 0 AND hfq_close > 0
), walk AS (
    SELECT ticker, place, place AS opening, '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high
    FROM points
    WHERE place = 1
    UNION ALL
    SELECT ticker, place, if(fits, opening, place),
           if(fits, least_slope, '-inf'), if(fits, greatest_slope, 'inf')
    FROM (
        SELECT w.ticker, p.place, w.opening,
               greatest(w.low, max((sign(p.x - q.x) * (p.y - q.y) - 0.01002) / abs(p.x - q.x))
                                   FILTER (p.x != q.x)) AS least_slope,
               least(w.high, min((sign(p.x - q.x) * (p.y - q.y) + 0.01002) / abs(p.x - q.x))
                                 FILTER (p.x != q.x)) AS greatest_slope,
               least_slope <= greatest_slope
                   AND bool_and(p.x != q.x OR abs(p.y - q.y) <= 0.01002) AS fits
        FROM walk w
        JOIN points p ON p.ticker = w.ticker AND p.place = w.place + 1
        JOIN points q ON q.ticker = w.ticker AND q.place BETWEEN w.opening AND w.place
        GROUP BY w.ticker, p.place, w.opening, w.low, w.high
    )
)
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars,
       count(*) FILTER (detected AND place > opening) AS n_false_alarms
FROM walk JOIN points USING (ticker, place)
GROUP BY ticker, opening
