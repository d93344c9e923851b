-- Ticks that have a symbol and a price above zero.
SELECT * FROM ticks WHERE symbol IS NOT NULL AND price > 0
