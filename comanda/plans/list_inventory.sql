-- Active products with stock levels and category (id, name, color).
select p.*, case when c.id is null then null else {'id': c.id, 'name': c.name, 'color': c.color} end as category
from menu_products p left join menu_categories c on c.id = p.category_id
where p.is_active
