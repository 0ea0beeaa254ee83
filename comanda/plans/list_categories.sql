-- Every category with each of its active products (one row per pair; empty categories keep one row).
select c.*,
       p.id as product_id, p.id_key as product_id_key, p.name as product_name, p.description as product_description,
       p.price as product_price, p.cost as product_cost, p.image_url as product_image_url, p.sku as product_sku,
       p.category_id as product_category_id, p.is_available as product_is_available, p.is_active as product_is_active,
       p.preparation_time as product_preparation_time, p.sort_order as product_sort_order, p.stock as product_stock,
       p.min_stock as product_min_stock, p.created_at as product_created_at, p.updated_at as product_updated_at
from menu_categories c
left join (select * from menu_products where is_active) p on p.category_id = c.id
