WITH prices AS (SELECT (original_price * 100)::BIGINT AS cents FROM sales_export),
bins AS (
    SELECT unnest(range(30))::INTEGER AS bin, low - if(low = high, 50, 0) AS lo, high + if(low = high, 50, 0) AS hi
    FROM (SELECT min(cents) AS low, max(cents) AS high FROM prices)
    WHERE low IS NOT NULL
),
-- Edges are in thirtieths of a cent, which makes them whole numbers.
edges AS (SELECT bin, 30 * lo + bin * (hi - lo) AS starts, starts + hi - lo AS stops FROM bins)
SELECT bin, starts / 3000 AS lower_edge, stops / 3000 AS upper_edge, count(cents) AS n_rows
FROM edges LEFT JOIN prices ON 30 * cents >= starts AND 30 * cents < stops + (bin = 29)::INTEGER
GROUP BY ALL
