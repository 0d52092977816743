SELECT c.*, m.category, m.name, m.price, m.is_popular, m.menu_type
FROM cleaned c LEFT JOIN menu_items m ON c.item_id = m.item_id WHERE c.session_id IS NOT NULL
