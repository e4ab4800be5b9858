-- `part` over `whole` to one decimal, ties to even.
(round_even(10 * part / nullif(whole, 0), 0)::BIGINT * 0.1)
