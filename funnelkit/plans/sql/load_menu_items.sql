SELECT item_id, category, name, price, is_popular, menu_type FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS k FROM (SELECT DISTINCT * FROM menu_items))
WHERE k = 1 AND item_id IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
    AND is_popular IS NOT NULL AND menu_type IS NOT NULL
    AND length(category) <= 64 AND length(name) <= 160 AND length(menu_type) <= 16
