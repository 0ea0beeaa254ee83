-- Active tracked products at or below their minimum stock, with category (id, name).
select p.*, case when c.id is null then null else {'id': c.id, 'name': c.name} end as category
from menu_products p left join menu_categories c on c.id = p.category_id
where p.is_active and p.stock is not null and p.min_stock is not null and p.stock <= p.min_stock
