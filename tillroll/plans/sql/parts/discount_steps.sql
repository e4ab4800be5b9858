-- Discount over price in ten-thousandths, half away from zero. DuckDB would divide decimals as doubles.
(sign(discount_applied) * sign(original_price) * (
    ((abs(discount_applied) * 100)::BIGINT * 20000 + (abs(original_price) * 100)::BIGINT)
    // nullif((abs(original_price) * 200)::BIGINT, 0)
))
