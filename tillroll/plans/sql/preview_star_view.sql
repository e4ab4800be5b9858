SELECT row_number() OVER (ORDER BY item_id)::INTEGER AS position, * FROM (${star_view}) QUALIFY position <= 5
