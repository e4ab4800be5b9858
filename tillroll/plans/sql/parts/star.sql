star AS (
    SELECT item_id, sale_id, sale_date, customer_id, first_name, last_name, email, gender,
           age.label_text AS age_range, signup_date, land.label_text AS country, product_id, product_name,
           kind.label_text AS category, maker.label_text AS brand, hue.label_text AS color, fit.label_text AS size,
           catalog_price, cost_price, channel_name AS channel, campaign_name AS channel_campaigns,
           quantity, original_price, discount_applied,
           (discount_applied > 0)::INTEGER AS discounted,
           (${discount_steps} * 0.0001)::DECIMAL(15,4) AS discount_percent,
           (original_price - discount_applied)::DECIMAL(11,2) AS unit_price,
           (${amount})::DECIMAL(22,2) AS item_total
    FROM sale_items
    JOIN sales USING (sale_id)
    JOIN products USING (product_id)
    JOIN customers USING (customer_id)
    JOIN channels USING (channel_id)
    JOIN labels age ON age.lookup_name = 'age_ranges' AND age.label_id = age_range_id
    JOIN labels land ON land.lookup_name = 'countries' AND land.label_id = country_id
    JOIN labels kind ON kind.lookup_name = 'categories' AND kind.label_id = category_id
    JOIN labels maker ON maker.lookup_name = 'brands' AND maker.label_id = brand_id
    JOIN labels hue ON hue.lookup_name = 'colors' AND hue.label_id = color_id
    JOIN labels fit ON fit.lookup_name = 'sizes' AND fit.label_id = size_id
)
