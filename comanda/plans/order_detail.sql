-- Every current order with its whole table row and each current line with its whole product row.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select o.*,
       t.number as table_number, t.name as table_name, t.capacity as table_capacity, t.status as table_status,
       t.section as table_section, t.is_active as table_is_active, t.created_at as table_created_at,
       t.updated_at as table_updated_at,
       l.id as item_id, l.product_id as item_product_id, l.product_name as item_product_name,
       l.unit_price as item_unit_price, l.quantity as item_quantity, l.subtotal as item_subtotal,
       l.notes as item_notes, l.status as item_status, l.discount_amount as item_discount_amount,
       l.created_at as item_created_at, l.updated_at as item_updated_at,
       p.id_key as product_id_key, p.name as product_name, p.description as product_description,
       p.price as product_price, p.cost as product_cost, p.image_url as product_image_url, p.sku as product_sku,
       p.category_id as product_category_id, p.is_available as product_is_available,
       p.is_active as product_is_active, p.preparation_time as product_preparation_time,
       p.sort_order as product_sort_order, p.stock as product_stock, p.min_stock as product_min_stock,
       p.created_at as product_created_at, p.updated_at as product_updated_at
from o
left join dining_tables t on t.id = o.table_id
left join l on l.order_id = o.id
left join menu_products p on p.id = l.product_id
