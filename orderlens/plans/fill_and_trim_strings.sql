SELECT line_id, ingested_at, trim(coalesce(product_name, 'Unknown'), {WS}) AS product_name, trim(coalesce(product_type, 'Unknown'), {WS}) AS product_type, trim(coalesce(market, 'Unknown'), {WS}) AS market, trim(coalesce(country, 'Unknown'), {WS}) AS country, trim(coalesce(city, 'Unknown'), {WS}) AS city, trim(coalesce(ship_mode, 'Unknown'), {WS}) AS ship_mode, trim(coalesce(source_file, 'Unknown'), {WS}) AS source_file FROM dedup
