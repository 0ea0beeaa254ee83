-- Every current order with its table number and name and each current line with its product's name and image.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select o.*, t.number as table_number, t.name as table_name,
       l.id as item_id, l.product_id as item_product_id, l.product_name as item_product_name,
       l.unit_price as item_unit_price, l.quantity as item_quantity, l.subtotal as item_subtotal,
       l.notes as item_notes, l.status as item_status, l.discount_amount as item_discount_amount,
       l.created_at as item_created_at, l.updated_at as item_updated_at,
       p.name as product_current_name, p.image_url as product_image_url
from o
left join dining_tables t on t.id = o.table_id
left join l on l.order_id = o.id
left join menu_products p on p.id = l.product_id
