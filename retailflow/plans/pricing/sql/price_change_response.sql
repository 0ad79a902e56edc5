-- The units requested in the 24 hours before and from each price change.
-- uses: price_history
WITH demand AS (SELECT DISTINCT * FROM line_changes WHERE op = 'insert' AND quantity > 0)
SELECT h.seq, h.product_id, h.ts, oldPrice AS old_price, newPrice AS new_price,
    coalesce(sum(quantity) FILTER (d.ts < h.ts), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (d.ts >= h.ts), 0)::BIGINT AS units_after
FROM price_history h
LEFT JOIN demand d ON d.product_id = h.product_id
    AND d.ts >= h.ts - INTERVAL 24 HOURS AND d.ts < h.ts + INTERVAL 24 HOURS
GROUP BY ALL
