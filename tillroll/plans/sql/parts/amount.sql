quantity * (original_price - discount_applied)::DECIMAL(22,2)
